"""Crowdfunding campaign features, each derived from a single row and small lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions import times
from foresift.functions.numbers import flag, log_scale, rate_per_time
from foresift.functions.strings import (
    char_count,
    clean_text,
    concat_text,
    field_count,
    is_true,
    word_count,
)
from foresift.operators.bounded import local_table
from foresift.operators.encoding import label_encode
from foresift.operators.joins import convert_currency, with_region_name
from foresift.operators.words import add_sentiment
from foresift.sources.inputs import (
    Source,
    load_opinion_lexicon,
    load_stop_words,
    load_table,
)

KEY = "project_id"
# US dollars per unit of each currency.
USD_EXCHANGE_RATES = {
    "AUD": 0.9451,
    "CAD": 0.9546,
    "DKK": 0.1507,
    "EUR": 1.3291,
    "GBP": 1.5883,
    "NOK": 0.1666,
    "NZD": 0.7787,
    "SEK": 0.1451,
    "USD": 1.0,
}
# Maps each feature name prefix to its text column and field separator.
TEXT_FIELDS = {
    "name": ("name", " "),
    "desc": ("description", " "),
    "keywords": ("keywords", "-"),
}
LENGTHS, WORD_COUNTS, PIECES = (
    [f"{prefix}_{suffix}" for prefix in TEXT_FIELDS]
    for suffix in ("len", "count", "pieces")
)
TIME_GAPS = {
    "prep_days": ("created_at", "launched_at"),
    "duration_days": ("launched_at", "deadline"),
    "lifespan_days": ("created_at", "deadline"),
    "extra_days": ("state_changed_at", "deadline"),
}
MONTH_FEATURES = {
    "created_month": "created_at",
    "launched_month": "launched_at",
    "deadline_month": "deadline",
    "changed_month": "state_changed_at",
}
MAIN_FEATURES = """
    sentiment prep_days duration_days extra_days dollar_goal name_len desc_len keywords_len
    desc_count communication_disabled created_week deadline_week launch_hour ended_early
    is_northern_america deadline_weekend is_2010 is_2011 is_2012 is_2013 since_2014 since_2015
""".split()
LEAKY_FEATURES = ("extra_days", "ended_early")


def is_labelled() -> Column:
    """Check if a campaign is in the training split and has a known outcome."""
    return (F.col("split") == "train") & F.col("final_status").isin(0, 1)


def time_gap(name: str, unit: str = "days") -> Column:
    """Return the elapsed time between the two columns in ``TIME_GAPS[name]``."""
    return times.elapsed_time(*map(F.col, TIME_GAPS[name]), unit)


def text_size_features(if_blank: str | None = None) -> dict[str, Column]:
    """Return character, word and delimited field counts for the three text columns.

    If ``if_blank`` is given, it replaces null or empty text before counting.
    """

    def fill_blank(text: Column) -> Column:
        return (
            text if if_blank is None else F.when(text != "", text).otherwise(if_blank)
        )

    texts = [
        (fill_blank(F.col(column)), separator)
        for column, separator in TEXT_FIELDS.values()
    ]
    return {
        **{name: char_count(text) for name, (text, _) in zip(LENGTHS, texts)},
        **{name: word_count(text) for name, (text, _) in zip(WORD_COUNTS, texts)},
        **{name: field_count(*text) for name, text in zip(PIECES, texts)},
    }


def time_features() -> dict[str, Column]:
    """Derive time gaps and calendar features from a campaign's four timestamps."""
    utc = {
        column: times.epoch_to_utc(F.col(column)) for column in MONTH_FEATURES.values()
    }
    return {
        **{name: time_gap(name) for name in TIME_GAPS},
        "ended_early": times.ended_early(F.col("deadline"), F.col("state_changed_at")),
        "created_week": times.week_of_year(utc["created_at"]),
        "deadline_week": times.week_of_year(utc["deadline"]),
        "launch_hour": times.date_parts(utc["launched_at"])["hour"],
        "deadline_weekend": times.is_weekend(utc["deadline"]),
        **{
            name: times.year_month(utc[column])
            for name, column in MONTH_FEATURES.items()
        },
    }


def with_dollar_goal(campaigns: DataFrame, drop_unknown: bool = False) -> DataFrame:
    """Add the fixed exchange ``rate`` and ``dollar_goal``, the goal converted to USD."""
    rates = list(USD_EXCHANGE_RATES.items())
    rates_df = local_table(
        campaigns.sparkSession, rates, "currency string, rate double"
    )
    return convert_currency(campaigns, rates_df, "goal", "dollar_goal", drop_unknown)


def with_derived_features(campaigns: DataFrame) -> DataFrame:
    """Add all text size, time and goal features; Spark prunes any that are unused."""
    scaled_features = {
        "goal_per_day": rate_per_time(F.col("goal"), F.col("duration_days")),
        "dollars_per_day": rate_per_time(F.col("dollar_goal"), F.col("duration_days")),
        "log_goal": log_scale(F.col("goal"), "log1p"),
        "log_prep": log_scale(F.col("prep_days")),
        "log_duration": log_scale(F.col("duration_days")),
    }
    enriched = with_dollar_goal(campaigns).withColumns(
        text_size_features() | time_features()
    )
    return enriched.withColumns(scaled_features)


def campaign_text_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the characters, words and fields in each campaign's name, description and keywords."""
    sizes = text_size_features()
    return load_table(spark, source, "campaigns").withColumns(sizes).select(KEY, *sizes)


def campaign_time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive time gaps in days, calendar features and a formatted deadline for each campaign."""
    features = time_features() | {
        "deadline_ts": times.epoch_to_timestamp(F.col("deadline")),
        "deadline_text": times.epoch_to_ctime(F.col("deadline")),
    }
    return (
        load_table(spark, source, "campaigns")
        .withColumns(features)
        .select(KEY, *features)
    )


def campaign_dollar_goals(spark: SparkSession, source: Source) -> DataFrame:
    """Express each goal in USD, per day and on a log scale, to make goals comparable."""
    columns = (
        "rate",
        "dollar_goal",
        "dollars_per_day",
        "log_goal",
        "log_prep",
        "log_duration",
    )
    return with_derived_features(load_table(spark, source, "campaigns")).select(
        KEY, *columns
    )


def campaign_features(
    spark: SparkSession, source: Source, hindsight: bool = True
) -> DataFrame:
    """Build the main model's 22 text, time, goal, region and sentiment features.

    The two ``LEAKY_FEATURES`` are only known after a campaign ends. Pass ``hindsight=False`` to
    exclude them and avoid target leakage.
    """
    campaigns = with_derived_features(load_table(spark, source, "campaigns"))
    created_at = times.epoch_to_utc(F.col("created_at"))
    flagged = with_region_name(
        campaigns, load_table(spark, source, "country_regions")
    ).withColumns(
        {
            "communication_disabled": flag(is_true(F.col("disable_communication"))),
            "is_northern_america": (F.col("region_name") == "Northern America").cast(
                "int"
            ),
            **times.year_flags(created_at, exact=range(2010, 2014), since=(2014, 2015)),
        }
    )
    word_lists = (load_opinion_lexicon(spark, source), load_stop_words(spark, source))
    features = [
        name for name in MAIN_FEATURES if hindsight or name not in LEAKY_FEATURES
    ]
    scored = add_sentiment(flagged, ["description"], *word_lists)
    return scored.select(KEY, "split", "final_status", *features)


def campaign_clean_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's concatenated text without punctuation, and its relative URL."""
    return load_table(spark, source, "campaigns").select(
        KEY,
        clean_text(concat_text("description", "name", "keywords")).alias("clean_text"),
        concat_text(KEY, "keywords", separator="/").alias("link"),
    )


def campaign_label_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Label-encode country and the communication flag across splits, and country also per split."""
    categories = {
        "country_code": F.col("country"),
        "country_code_in_split": F.col("country"),
        "communication_code": F.lower("disable_communication"),
    }
    campaigns = load_table(spark, source, "campaigns")
    encoded = label_encode(
        campaigns, categories, within={"country_code_in_split": F.col("split")}
    )
    return encoded.select(KEY, "split", *categories)
