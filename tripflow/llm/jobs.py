"""The corpus operations over a folder of input tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import quality, toxicity
from tripflow.llm.decontamination import contaminated
from tripflow.llm.exact_duplicates import exact_duplicates
from tripflow.llm.filter_interactions import filter_interactions
from tripflow.llm.frames import table
from tripflow.llm.labelled import held_out, labelled_sample, unlabelled_sample
from tripflow.llm.main_text import main_text
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.neighbours import nearest
from tripflow.llm.packing import pack
from tripflow.llm.personal_data import personal_data
from tripflow.llm.phrases import collocations
from tripflow.llm.tokens import token_counts


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, tables_dir, "documents"), n=2, threshold=0.8)


def pack_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, tables_dir, "documents"), capacity=2048)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed 2048."""
    return token_counts(table(spark, tables_dir, "documents"), limit=2048)


def contaminated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, copied or edited."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_model(spark: SparkSession, tables_dir: str, per_class: int = 2500) -> toxicity.ToxicityModel:
    """Fitted on at most ``per_class`` labelled documents of each kind, two folds of three."""
    return toxicity.train(*labelled_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), "toxic", 3, 1, per_class))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from the fit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_column(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, tables_dir: str, per_class: int = 3000) -> DataFrame:
    """Quality of every document, and whether it was held out from the fit.

    The fit sees at most ``per_class`` documents labelled good, as trusted, and
    twice as many of the whole corpus without labels, all outside the held-out fold.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    _, good = labelled_sample(docs, table(spark, tables_dir, "labels"), "quality", 5, 0, per_class)
    model = quality.train(good, unlabelled_sample(docs, 5, 0, 2 * per_class))
    scored = quality.score_column(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data(table(spark, tables_dir, "documents"))


def filter_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_interactions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the same text, white space aside, and the one of each group that stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations(table(spark, tables_dir, "documents"))
