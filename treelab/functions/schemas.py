"""Column layouts of the two feeds: hourly bike demand and crawled web pages."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of the hourly export, in file order.
HOUR_EXPORT_COLUMNS = [
    "instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday",
    "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
    "casual", "registered", "cnt",
]

# The 11 demand features, in model order (export fields 2 and 4 to 13).
HOUR_FEATURES = [
    "season", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
    "temp", "atemp", "hum", "windspeed",
]

HOUR_LABEL = "cnt"

# Columns of a delivered hourly record: the export columns, then the station and load time.
HOUR_RECORD_COLUMNS = HOUR_EXPORT_COLUMNS + ["station_id", "loaded_at"]

HOUR_KEY = ["station_id", "dteday", "hr"]


def hour_export_schema() -> T.StructType:
    """Declared schema of an hourly export line: instant bigint, dteday string, 15 doubles."""
    fields = [T.StructField("instant", T.LongType()), T.StructField("dteday", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in HOUR_EXPORT_COLUMNS[2:]]
    return T.StructType(fields)


# The 22 numeric page measures, in table order (alchemy_category_score to spelling_errors_ratio).
PAGE_NUMERIC = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frame_tag_ratio", "has_domain_link", "html_ratio", "image_ratio",
    "is_news", "lengthy_link_domain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "number_of_links", "numwords_in_url",
    "parametrized_link_ratio", "spelling_errors_ratio",
]

PAGE_LABEL = "label"

# The 27 columns of a crawl line, in file order.
PAGE_LINE_COLUMNS = ["url", "urlid", "boilerplate", "alchemy_category"] + PAGE_NUMERIC + [PAGE_LABEL]

# Columns of a delivered page record: the crawl columns, then the fetch time.
PAGE_RECORD_COLUMNS = PAGE_LINE_COLUMNS + ["fetched_at"]

# The page columns every model and statistic reads; the page text is not among them.
PAGE_MODEL_COLUMNS = ["url", "urlid", "alchemy_category"] + PAGE_NUMERIC + [PAGE_LABEL, "fetched_at"]


def page_line_schema() -> T.StructType:
    """Declared schema of a crawl line: url, urlid bigint, boilerplate, category, 23 doubles."""
    fields = [
        T.StructField("url", T.StringType()),
        T.StructField("urlid", T.LongType()),
        T.StructField("boilerplate", T.StringType()),
        T.StructField("alchemy_category", T.StringType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in PAGE_NUMERIC + [PAGE_LABEL]]
    return T.StructType(fields)


def lines_schema() -> T.StructType:
    """Schema of a table of raw text lines: file path, 1-based line number, text."""
    return T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ])


def ddl(schema: T.StructType) -> str:
    """DDL text of a flat schema, as `from_csv` and readers accept it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
