"""From raw documents to token files for training.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of the documents; the last one describes the files it wrote.
Results are written between stages, so that a lost executor costs one stage at
most.

Documents may repeat, lack an id, source or text, and have any further columns,
which come out as they are.  A document without words is kept or dropped by its
quality, never a near-duplicate, holds no benchmark passage, and takes no part in
the mix.  Of near-duplicates the smallest id stays, and an empty table passes all
stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm.common import read_table, run_folder, stored
from fennec.llm.decontamination import find_benchmark_passages
from fennec.llm.mixing import cycled_weights, mix_sources
from fennec.llm.near_duplicates import drop_near_duplicates
from fennec.llm.quality import fit_quality, score_quality
from fennec.llm.token_files import read_token_files, write_token_files


def whole_rows(docs: DataFrame) -> DataFrame:
    """The columns that a stage looks at, with the whole row beside them, so that
    no other column of the documents can clash with what the stage adds."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where("quality is not null").dropDuplicates(["doc_id"])
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model, output="_score").where("_score >= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(whole_rows(docs), read_table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their weights: leave documents out or repeat them."""
    mixed = mix_sources(whole_rows(docs), cycled_weights(docs)).where("taken > 0")
    copies = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.select("_row", F.explode(copies)).select("_row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files; returns what they hold by document."""
    path = f"{run_folder(spark, 'corpus')}/shards"
    write_token_files(docs, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage_{number}")
    return docs
