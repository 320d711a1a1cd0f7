"""Publish model evaluation metrics as small report tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.scratch import allocate_location
from matchlake.session import REPORT_DIR
from matchlake.sources.layer import Layer


def get_report_view_name(model_name: str) -> str:
    """Return the name of the temp view for a model's latest report."""
    return f"{model_name}_report"


def get_report_location(spark: SparkSession, name: str) -> str:
    """Return a directory under ``spark.matchlake.reportDir``, or on scratch storage if it is unset."""
    report_dir = spark.conf.get(REPORT_DIR, None)
    return f"{report_dir}/{name}" if report_dir else allocate_location(spark, name)


def publish_report(model_name: str, report: DataFrame) -> None:
    """Write a new version of a model's report as Parquet and register it as a temp view."""
    spark = report.sparkSession
    view_name = get_report_view_name(model_name)
    layer = Layer(
        spark, get_report_location(spark, model_name), {view_name: report.schema}
    )
    published = layer.update(lambda draft: draft.replace(view_name, report))
    published.read(view_name).createOrReplaceTempView(view_name)
