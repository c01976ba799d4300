"""Write and read a corpus as bit-packed token shards ordered by document id.

Each task writes uniquely named shards, and Spark commits a manifest of the shards from successful
tasks. Orphaned shards from a lost executor are not in the manifest and are never read.
"""

import functools
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foregauge.llm.batches import to_list_array, map_slices
from foregauge.llm.corpus import select_unique_documents
from foregauge.llm.token_shard import ShardReader, ShardWriter
from foregauge.llm.tokenizing import Tokenizer, id_checksums
from foregauge.session import get_parallelism
from foregauge.sources.files import Folder, arrow_file_system

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_ids long"
)
IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    ids_per_shard: int = 2**27,
) -> None:
    """Tokenize each text, append ``end_id``, and write shards in ascending ``doc_id`` order.

    Null or empty texts encode to just ``end_id``. Rows with a null id are dropped, and duplicate
    ids keep the text that sorts last. Documents never span shards: a shard is closed soon after
    it reaches ``ids_per_shard`` tokens. The folder must not already contain a manifest.
    """
    target = Folder(docs.sparkSession, folder)
    sorted_docs = (
        select_unique_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_partition = functools.partial(
        _write_shards, target.url(), tokenizer, end_id, ids_per_shard
    )
    map_slices(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        target / "manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its global token offset as ``start``."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(
        Folder(spark, folder) / "manifest"
    )
    running_total = F.sum("n_ids").over(Window.orderBy("first_doc_id"))
    return shards.withColumn("start", running_total - F.col("n_ids"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``ids`` and ``ids_crc32``."""
    shards = read_manifest(spark, folder).repartition(get_parallelism(spark))
    read_partition = functools.partial(_read_shards, Folder(spark, folder).url())
    return map_slices(
        shards,
        read_partition,
        "doc_id long, start long, ids array<int>, ids_crc32 long",
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Return a document's token ids, reading only its blocks. Raises ``KeyError`` if absent."""
    in_shard_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    shard = read_manifest(spark, folder).filter(in_shard_range).select("file").first()
    if shard is None:
        raise KeyError(doc_id)
    fs, root = arrow_file_system(Folder(spark, folder).url())
    with fs.open_input_file(f"{root}/{shard.file}") as stream:
        return ShardReader(stream).document(doc_id)


def _write_shards(
    url: str,
    tokenizer: Tokenizer,
    end_id: int,
    ids_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(url)
    bit_width = max(tokenizer.largest_id, end_id, 1).bit_length()
    for first_batch in batches:
        shard_path = (
            f"shards/{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.tokens"
        )
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/{shard_path}") as stream:
            writer = ShardWriter(stream, bit_width)
            for batch in itertools.chain([first_batch], batches):
                writer.add(
                    batch["doc_id"].to_numpy(), *tokenizer.encode(batch["text"], end_id)
                )
                if writer.n_ids >= ids_per_shard:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [shard_path],
                "first_doc_id": writer.doc_ids[:1],
                "last_doc_id": writer.doc_ids[-1:],
                "n_documents": [len(writer.doc_ids)],
                "n_ids": [writer.n_ids],
            }
        )


def _read_shards(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(url)
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as stream:
            reader = ShardReader(stream)
            _, batch_starts = np.unique(
                reader.bounds[:-1] // IDS_PER_BATCH, return_index=True
            )
            for start, end in itertools.pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.bounds[start : end + 1]
                ids = to_list_array(
                    reader.ids(offsets[0], offsets[-1]).view(np.int32),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "ids": ids,
                        "ids_crc32": id_checksums(ids),
                    }
                )
