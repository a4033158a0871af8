"""Jobs that parse uploaded holdings files and update the stored holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators.skew import join_by_portfolio
from lowtide.operators.valuation import positions
from lowtide.plans.inputs import Inputs
from lowtide.sources.store import Store, publish
from lowtide.sources.tables import read_table
from lowtide.sources.uploads import upload_rows, with_problem

_APPLIED_UPLOADS_SCHEMA = {
    "portfolio_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "upload_id": "bigint",
}


def read_holding_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ticker and shares from uploaded holdings files by header name. A bad file does not affect the others.

    Publishes ``lines``. Files that are missing, lack a required column or have no data rows go to ``unusable_uploads``.
    """
    uploads_df = read_table(spark, data_dir, "holding_files")
    return publish(
        spark,
        output,
        lines=upload_rows(uploads_df),
        unusable_uploads=_filter_unusable_uploads(uploads_df),
    ).read("lines")


def replace_holdings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace each portfolio's stored ``holdings`` with its latest usable upload.

    The store is initialized from the input holdings table. ``applied_uploads`` tracks each portfolio's last applied
    upload, so neither it nor an older one is applied again. Rejected files go to ``unusable_uploads``.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    if "holdings" not in store:
        store.overwrite(
            "holdings",
            inputs.positions().withColumn("upload_id", F.lit(None).cast("long")),
        )
        store.commit()

    uploads_df = inputs.table("holding_files")
    applied_df = store.read_or_empty("applied_uploads", _APPLIED_UPLOADS_SCHEMA)
    usable_df = (
        with_problem(uploads_df)
        .filter(F.col("problem").isNull())
        .select(*_APPLIED_UPLOADS_SCHEMA)
    )
    sort_key = F.struct("uploaded_at", "upload_id")
    latest_df = (
        usable_df.union(applied_df)
        .groupBy("portfolio_id")
        .agg(F.max(sort_key).alias("upload"))
    )
    unapplied_df = latest_df.select("portfolio_id", "upload.*").join(
        applied_df, list(_APPLIED_UPLOADS_SCHEMA), "left_anti"
    )
    pending_df = store.upsert("applied_uploads", unapplied_df, ["portfolio_id"])

    new_positions_df = positions(
        upload_rows(uploads_df.join(pending_df, "upload_id", "left_semi")), "upload_id"
    )
    unchanged_df = join_by_portfolio(
        store.read("holdings"), pending_df.select("portfolio_id"), "left_anti"
    )
    holdings_df = store.overwrite(
        "holdings", unchanged_df.unionByName(new_positions_df)
    )
    store.overwrite("unusable_uploads", _filter_unusable_uploads(uploads_df))
    store.commit()
    return holdings_df


def _filter_unusable_uploads(uploads_df: DataFrame) -> DataFrame:
    return with_problem(uploads_df).filter(F.col("problem").isNotNull())
