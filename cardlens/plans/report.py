"""The descriptive report: every analysis of a card-payment table, each written as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans import analyses
from cardlens.session import output_dir
from cardlens.sources.sinks import read_table, write_table

SECTIONS = {
    "basic_info": [analyses.table_shape, analyses.schema_profile, analyses.column_size_profile, analyses.head_rows,
                   analyses.tail_rows, analyses.rate_coverage, analyses.head_rates],
    "missing_values_analysis": [analyses.missing_values],
    "fraud_analysis": [analyses.class_balance],
    "temporal_analysis": [analyses.fraud_rate_by_weekday, analyses.fraud_rate_by_hour],
    "amount_analysis": [analyses.amount_describe_by_label, analyses.fraud_rate_by_currency, analyses.amount_histogram,
                        analyses.amount_box_stats, analyses.box_outliers, analyses.mean_amount_by_currency],
    "categorical_analysis": [analyses.value_counts, analyses.fraud_rate_by_category, analyses.fraud_rate_by_flag],
    "geographical_analysis": [analyses.fraud_rate_by_country, analyses.fraud_rate_by_city, analyses.top_countries_by_fraud_rate,
                              analyses.top_countries_by_volume, analyses.top_cities_by_fraud_rate],
    "activity_analysis": [analyses.activity_describe_by_label, analyses.activity_box_stats],
    "correlation_analysis": [analyses.correlation_matrix, analyses.target_correlations, analyses.correlation_pairs],
    "summary_statistics": [analyses.distinct_counts, analyses.amount_summary, analyses.time_span],
}


def analysis_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each analysis to a folder of its name in ``out``, then the ``manifest``, and return the manifest.

    The manifest has one row ``(section, table, n_rows)`` per table.  A rerun
    replaces every table of the report before it writes the new manifest.
    """
    out, rows = out or output_dir(spark, "analysis_report", tables_dir), []
    for section, parts in SECTIONS.items():
        for analysis in parts:
            path = f"{out}/{analysis.__name__}"
            write_table(analysis(spark, tables_dir), path)
            rows.append((section, analysis.__name__, read_table(spark, path).count()))
    write_table(spark.createDataFrame(rows, "section string, table string, n_rows bigint").coalesce(1), f"{out}/manifest")
    return read_table(spark, f"{out}/manifest")
