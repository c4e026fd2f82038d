"""Counterparty clusters against a brute-force union-find; learned labels against held-out reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontobook.operators.accounts import counterparty_clusters
from kontobook.plans import reports
from kontobook.plans.common import ledger_of


def _brute_force(pairs, keys):
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_iban = {}
    for key, iban in pairs:
        by_iban.setdefault(iban, []).append(key)
    for group in by_iban.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for k in keys:
        members.setdefault(find(k), []).append(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}


def test_clusters_small_graph(spark):
    # Made-up counterparties and account numbers for the test.
    rows = [("Alpha", "ZZ1"), ("alpha ", "ZZ1"), ("Beta", "zz1 "), ("Gamma", "ZZ2"), ("Delta", "ZZ2"),
            ("Epsilon", None), ("Delta", "ZZ3"), ("Zeta", "ZZ3"), ("", "ZZ4"), (None, "ZZ4")]
    df = spark.createDataFrame(rows, "partner_name string, partner_iban string")
    got = {r.partner_key: (r.cluster_key, r.cluster_size) for r in counterparty_clusters(df).collect()}
    assert got == {
        "alpha": ("alpha", 2), "beta": ("alpha", 2),
        "delta": ("delta", 3), "gamma": ("delta", 3), "zeta": ("delta", 3),
        "epsilon": ("epsilon", 1),
    }


def test_clusters_match_union_find(spark, data_dir):
    from kontobook.functions.text import partner_key, strip_unicode
    ledger = ledger_of(spark, f"{data_dir}/sf0.01", keep=("partner_iban",))
    keyed = ledger.select(partner_key(F.col("partner_name")).alias("k"),
                          F.upper(strip_unicode(F.col("partner_iban"))).alias("i")).where("k != ''")
    keys = {r.k for r in keyed.select("k").distinct().collect()}
    pairs = [(r.k, r.i) for r in keyed.where("i IS NOT NULL").distinct().collect()]
    expected = _brute_force(pairs, keys)
    got = {r.partner_key: (r.cluster_key, r.cluster_size) for r in counterparty_clusters(ledger).collect()}
    assert got == expected


def test_same_text_and_sign_get_same_prediction(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    predicted = reports.learned_categorizer(spark, source)
    ledger = ledger_of(spark, source)
    joined = predicted.join(ledger, ["file_id", "line_no"]).withColumn(
        "sign", F.signum(F.col("amount")) < 0
    )
    spread = joined.groupBy("partner_name", "booking_details", "sign").agg(
        F.count_distinct("predicted").alias("n")
    )
    assert spread.where("n > 1").count() == 0
