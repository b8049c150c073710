"""The operators applied to a folder of tables: ``(spark, folder)`` -> DataFrame, one row per input row or piece."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import find_passages
from .exact_dedup import exact_duplicates
from .fill_in_middle import fill_in_middle, restore_texts
from .lexical_search import search_documents
from .licenses import scan_licenses
from .main_text import extract_main_text
from .near_dedup import near_duplicates
from .packing import pack_documents
from .personal_data import find_personal_data
from .tables import table
from .token_counts import count_tokens
from .toxicity import score_toxicity
from .url_filter import judge_urls
from .warc import archive_round_trip

#: Site rules for crawled pages: host and start of the path, and the verdict; the longest that fits wins.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in each document."""
    return find_personal_data(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed a context of 1024 tokens."""
    return count_tokens(table(spark, folder, "documents"), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), capacity=4096)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC records, repeated payloads as revisits, and read back."""
    return archive_round_trip(table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, percent=80)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses the site rules and the vocabulary allow."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its content comes from."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: their forms, sizes and checksums, also of the texts restored from them."""
    examples = restore_texts(fill_in_middle(table(spark, folder, "documents")))
    digests = (F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("output", "restored"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(table(spark, folder, "pages"))
