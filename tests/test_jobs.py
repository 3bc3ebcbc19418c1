"""Written tables are replaced by a rerun, and joins split the rows of a very large customer."""

import datetime as dt
import os

import pytest

from cardlens.operators.features import homes_in_force
from cardlens.operators.trends import amount_anomaly_zscores
from cardlens.plans import analyses, jobs, report
from cardlens.session import shared_dir


def written(spark, name):
    root = shared_dir(spark, "tables").removeprefix("file:")
    return [os.path.join(at, name) for at, folders, _ in os.walk(root) if name in folders]


def test_a_rerun_replaces_the_table(spark, sf001):
    n = jobs.load_usd_transactions(spark, sf001).count()
    assert jobs.load_usd_transactions(spark, sf001).count() == n
    assert len(written(spark, "usd_transactions")) == 1


def test_report_lists_what_it_wrote(spark, sf001, tmp_path, monkeypatch):
    with monkeypatch.context() as earlier:
        earlier.setattr(report, "SECTIONS", {"old": [analyses.time_span, analyses.table_shape]})
        assert report.analysis_report(spark, sf001, str(tmp_path)).count() == 2
    rows = report.analysis_report(spark, sf001, str(tmp_path)).collect()
    assert {r["table"] for r in rows} | {"manifest"} == set(os.listdir(tmp_path))
    assert len(rows) == sum(map(len, report.SECTIONS.values()))
    for r in rows:
        assert spark.read.parquet(f"{tmp_path}/{r['table']}").count() == r["n_rows"]


@pytest.fixture
def small_partitions(spark):
    """No broadcasts, and low limits for what counts as a skewed partition."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


def test_a_very_large_customer_is_split(spark, small_partitions):
    rows = [(f"TX_{i}", "CUST_1" if i % 2 else f"CUST_{i % 97}", float(i), dt.datetime(2025, 3, 1), "US") for i in range(60_000)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, amount_usd double, timestamp timestamp_ntz, country string").repartition(8)
    homes = spark.createDataFrame([(f"CUST_{i}", "US", dt.datetime(2025, 1, 1)) for i in range(97)],
                                  "customer_id string, home_country string, updated_at timestamp_ntz")
    for joined in (amount_anomaly_zscores(tx), homes_in_force(tx, homes, ["home_country"])):
        assert len(joined.collect()) == len(rows)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
