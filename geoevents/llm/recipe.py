"""Input tables and configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.llm.attention import GatedAttention
from geoevents.llm.mixing import Mixture
from geoevents.llm.quality import fit_quality_model
from geoevents.llm.winnowing import ShortRunThresholds

# A file below this size may contain only one row group, which would be read by a single task.
SINGLE_TASK_BYTES = 128 * 2**20

# Lines with this many words rarely repeat by chance, and a line in this many documents is boilerplate.
SHORT_RUNS = ShortRunThresholds(min_words=8, min_documents=10)

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16"),
    "encyclopedia": ("src17", "src18", "src19"),
}
TARGET_WEIGHTS = {
    "domain": {"web": 45, "books": 20, "news": 15, "encyclopedia": 20},
    "lang": {"en": 50, "de": 17, "fr": 17, "es": 16, "encyclopedia/en": 30},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read <name>.parquet from `data_dir`. It can be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it for parallelism if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and FileSystem(spark, data_dir).size(f"{data_dir}/documents.parquet")
        <= SINGLE_TASK_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def build_url_rules(spark: SparkSession) -> DataFrame:
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    return (
        spark.range(0, 1, 1, 1).select(F.inline(rules)).toDF("host", "path", "verdict")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string is `fold` modulo `num_folds`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def in_quality_holdout() -> Column:
    return in_fold(1, 3)


def in_language_model_holdout() -> Column:
    return in_fold(0, 10)


def train_quality_model(docs: DataFrame, data_dir: str) -> GatedAttention:
    """Train the quality model on the `labels` table, holding out one third of the labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~in_quality_holdout()))


def build_target_mixture() -> Mixture:
    """Build a mixture with the corpus's word count, split by `TARGET_WEIGHTS` and evenly by source (max two epochs)."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    ]
    levels = {
        "domain": F.coalesce(*domain_cases, F.lit("web")),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    return Mixture(levels, TARGET_WEIGHTS, max_epochs=2)
