"""The whole study from a user's own files: does the tone of comments explain an asset's price?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators.frames import date_window, fill_missing, project_rename, sort_by_date
from tonetide.operators.lexicon import CRITERIA, validate_criterion
from tonetide.plans import common
from tonetide.plans.fits import predictions
from tonetide.plans.tone import ASSET_KEYWORDS, DEFAULT_SYMBOL, DEFAULT_WINDOW, daily_tone_frame
from tonetide.sources.outputs import replace_tables
from tonetide.sources.tables import scan_csv


def tone_study(
    comments: DataFrame,
    word_list: str,
    price_export: str,
    output: str,
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
) -> DataFrame:
    """Daily tone beside prices and the fitted prices, saved as ``daily`` and ``predictions`` in ``output``.

    ``word_list`` is a CSV file with a column ``Word`` and one for each criterion, which counts above 0; ``price_export`` is
    one with ``Date`` and ``Price`` of one asset. A second run replaces both tables; a run that fails, as
    with an unknown criterion, leaves them. Returns the saved predictions.
    """
    validate_criterion(criterion)
    spark = comments.sparkSession
    lexicon = project_rename(scan_csv(spark, word_list), {name: name.lower() for name in ("Word", *CRITERIA)})
    lexicon = lexicon.withColumns({name.lower(): F.col(name.lower()).try_cast("double") for name in CRITERIA})
    prices = fill_missing(project_rename(scan_csv(spark, price_export), {"Date": "date", "Price": "price"}), {"price": ""})
    prices = prices.withColumns({"symbol": F.lit(symbol), "export_name": F.lit(price_export)})
    daily = common.staged(daily_tone_frame(comments, lexicon, prices, keywords, criterion, symbol), "study_daily_tone")
    fitted = predictions(date_window(daily, "comment_date", start, end), criterion)
    tables = {"daily": daily, "predictions": fitted}
    return replace_tables(output, {name: sort_by_date(df, "comment_date") for name, df in tables.items()})["predictions"]
