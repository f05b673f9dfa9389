"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

An insert adds a document's tokens, a delete takes them away, and a revision does both.
Each batch of changes is summed before it is committed, so a commit costs the size of the
batch and totals are sums over small files, never a recount of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.bpe import load_encoder, slices

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (= ``version``) and ``tokens`` of each row.

    Null and empty texts have 0 tokens; null sources and languages form groups of their own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in slices(batches):
            counts = [sum(map(len, encoder.encode(text or ""))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(counts, pa.int64())],
                ["doc_id", "source", "lang", "tokens"])

    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed rows of counted documents; a revision is its old count deleted and its new one inserted."""
    signed = [df.select(*KEYS, "tokens", F.lit(sign).alias("sign")) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The finished folder of each committed batch; of several attempts the first by name counts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/*/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = sorted((str(f.getPath().getParent().toString()) for f in found), reverse=True)
    return {f.rsplit("/", 2)[1]: f for f in folders}


def commit(spark: SparkSession, store: str, batch: str, signed: DataFrame) -> bool:
    """Adds a batch of signed changes to the totals in ``store``, once.

    Returns False and changes nothing if ``batch`` is there already. An attempt that
    stopped midway leaves a folder without a success marker, which is never read.
    """
    name = quote(batch, safe="")
    if name in _committed(spark, store):
        return False
    (signed.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .write.parquet(f"{store}/{name}/{uuid4().hex}"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; groups without documents are left out."""
    folders = list(_committed(spark, store).values())
    deltas = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    return (deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
