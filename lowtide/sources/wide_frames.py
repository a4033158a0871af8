"""Unpivot wide downloads (one column per field and ticker) into long-format price rows without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps source field names to output columns. All fields except Open are required.
_FIELD_TO_COLUMN = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
_REQUIRED_FIELDS = ("High", "Low", "Close", "Volume")


def unpivot_frames(frames_df: DataFrame) -> DataFrame:
    """Return one price row per frame, ticker and day row, converting NaN to null.

    Tickers missing a required field are skipped, as are rows with no trade date or only null values.
    """

    def get_field_value(field: str) -> Column:
        return F.nanvl(F.get("cells", F.col("place")[field]), F.lit(None))

    complete_indices = F.filter(
        _field_indices(), lambda indices: F.size(_get_missing_fields(indices)) == 0
    )
    return (
        frames_df.withColumn("places", complete_indices)
        .select("frame_id", "fetched_at", "places", F.inline("day_rows"))
        .filter(F.col("trade_date").isNotNull())
        # explode_outer stops Spark from inferring a size filter that would compute the indices a second time.
        .withColumn("place", F.explode_outer("places"))
        .select(
            "frame_id",
            "place.ticker",
            "trade_date",
            *(
                get_field_value(field).alias(column)
                for field, column in _FIELD_TO_COLUMN.items()
            ),
            "fetched_at",
        )
        .dropna(how="all", subset=list(_FIELD_TO_COLUMN.values()))
    )


def find_incomplete_tickers(frames_df: DataFrame) -> DataFrame:
    """Return the tickers that ``unpivot_frames`` skips in each frame, with their missing required fields."""
    return (
        frames_df.select("frame_id", F.explode(_field_indices()).alias("place"))
        .select(
            "frame_id",
            "place.ticker",
            _get_missing_fields(F.col("place")).alias("missing_fields"),
        )
        .filter(F.size("missing_fields") > 0)
    )


def _field_indices() -> Column:
    """Return one struct per ticker in a frame, with the index of each field's first header, or -1 if it is absent."""

    def build_ticker_indices(ticker: Column) -> Column:
        def find_index(field: str) -> Column:
            header = F.struct(F.lit(field).alias("field_name"), ticker.alias("ticker"))
            return (F.array_position("headings", header) - 1).cast("int")

        return F.struct(
            ticker.alias("ticker"),
            *(find_index(field).alias(field) for field in _FIELD_TO_COLUMN),
        )

    return F.transform(
        F.array_distinct(F.array_compact("headings.ticker")), build_ticker_indices
    )


def _get_missing_fields(indices: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(indices[field] < 0, field) for field in _REQUIRED_FIELDS))
    )
