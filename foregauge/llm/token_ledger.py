"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch writes a changelog with sign +1 for every inserted count and sign -1 for every
retracted count; an update produces both. The new totals are the previous totals plus these
deltas, so only changed texts are tokenized.

Each batch writes to a new folder and becomes visible once a numbered commit file references it.
Commits are idempotent: failed batches can be retried, and already committed batch ids are ignored.
If two concurrent writers race for the same commit number, one fails.

Finding the counts to retract requires scanning the full changelog. Compaction reduces it to the
active entries, so this cost scales with the size of the corpus rather than its history.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foregauge.llm.corpus import filter_by_id, deduplicate_by_id, text_or_empty
from foregauge.llm.tokenizing import Tokenizer
from foregauge.session import create_empty_dataframe, checkpoint_to_parquet
from foregauge.sources.files import Folder

GROUP = ["source", "lang", "tokenizer"]
ENTRY_COLUMNS = ["doc_id", *GROUP, "revision", "n_tokens"]
SCHEMAS = {
    "changes": "doc_id long, source string, lang string, tokenizer string, revision long, "
    "n_tokens long, sign int",
    "totals": "source string, lang string, tokenizer string, n_documents long, n_tokens long",
}


class TokenLedger:
    """A token count ledger stored in a folder, which need not exist yet.

    Documents require ``doc_id``, ``text``, ``source`` and ``lang``. Null texts have zero tokens, and
    a null source or language forms its own group. Rows with a null id are dropped, and duplicate
    ids keep the text that sorts last. Counts are tracked separately per tokenizer version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group."""
        return self._read("totals", list(self._batches().values())[-1:])

    def commit(
        self,
        batch_id: str,
        tokenizer: Tokenizer,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Delete the ids in ``deletes``, then insert or update the documents in ``upserts``.

        Deleting an unknown id is a no-op. Returns whether the batch was new.
        """
        batches = self._batches()
        if batch_id in batches:
            return False

        changes = self._read("changes", [])
        affected_ids = changes.select("doc_id")
        if deletes is not None:
            affected_ids = affected_ids.union(deletes.select("doc_id"))
        if upserts is not None:
            affected_ids = affected_ids.union(upserts.select("doc_id"))
            changes = _count_tokens(upserts, tokenizer).withColumn("sign", F.lit(1))
        retractions = _active_entries(
            self._history(batches, tokenizer).join(affected_ids, "doc_id", "semi")
        )
        changes = changes.unionByName(retractions.withColumn("sign", F.lit(-1)))

        batch_dir = f"batches/{uuid.uuid4().hex}"
        changes.write.parquet(self._folder / f"{batch_dir}/changes")
        previous_totals = self._read("totals", list(batches.values())[-1:])
        totals = _update_totals(previous_totals, self._read("changes", [batch_dir]))
        totals.write.parquet(self._folder / f"{batch_dir}/totals")
        self._record(batches | {batch_id: batch_dir})
        return True

    def synchronise(
        self, batch_id: str, tokenizer: Tokenizer, corpus: DataFrame
    ) -> bool:
        """Commit the inserts, updates and deletes needed to sync the ledger with ``corpus``."""
        batches = self._batches()
        if not batches or batch_id in batches:
            return self.commit(batch_id, tokenizer, corpus)
        corpus = _normalize_documents(corpus)
        existing = checkpoint_to_parquet(
            _active_entries(self._history(batches, tokenizer)).select(
                "doc_id", "revision"
            )
        )
        changed = checkpoint_to_parquet(
            corpus.select("doc_id", _revision_hash()).join(
                existing, existing.columns, "anti"
            )
        )
        deletes = existing.join(corpus, "doc_id", "anti")
        return self.commit(batch_id, tokenizer, filter_by_id(corpus, changed), deletes)

    def compact(self, batch_id: str) -> bool:
        """Commit a snapshot that supersedes all earlier batches, leaving their files in place.

        Totals are unchanged, and earlier batch ids are still ignored if they are replayed.
        Returns whether the batch was new.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        batch_dir = f"batches/{uuid.uuid4().hex}"
        previous_dirs = list(batches.values())
        snapshot = _active_entries(self._read("changes", previous_dirs)).withColumn(
            "sign", F.lit(1)
        )
        snapshot.write.parquet(self._folder / f"{batch_dir}/changes")
        self._read("totals", previous_dirs[-1:]).write.parquet(
            self._folder / f"{batch_dir}/totals"
        )
        self._record(dict.fromkeys([*batches, batch_id], batch_dir))
        return True

    def _record(self, batches: dict[str, str]) -> None:
        self._folder.create_text(
            f"commits/{len(batches) - 1:010d}.json", json.dumps(batches)
        )

    def _batches(self) -> dict[str, str]:
        """Return a mapping of committed batch ids to their folders, oldest first."""
        commits = [
            name for name in self._folder.names_in("commits") if name.endswith(".json")
        ]
        return (
            json.loads(self._folder.read_text(f"commits/{commits[-1]}"))
            if commits
            else {}
        )

    def _history(self, batches: dict[str, str], tokenizer: Tokenizer) -> DataFrame:
        changes = self._read("changes", list(batches.values()))
        return changes.filter(F.col("tokenizer") == tokenizer.version)

    def _read(self, table: str, batch_dirs: list[str]) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[table])
        if not batch_dirs:
            return create_empty_dataframe(self._spark, schema)
        paths = [
            self._folder / f"{batch_dir}/{table}"
            for batch_dir in dict.fromkeys(batch_dirs)
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def _normalize_documents(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            *[F.col(name).cast("string").alias(name) for name in ("source", "lang")],
            text_or_empty().alias("text"),
        )
    )


def _revision_hash() -> Column:
    return F.xxhash64(F.to_json(F.struct("source", "lang")), "text").alias("revision")


def _count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return _normalize_documents(documents).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        _revision_hash(),
        tokenizer.count(F.col("text")).alias("n_tokens"),
    )


def _active_entries(changes: DataFrame) -> DataFrame:
    """Return the entries that have not been retracted."""
    return (
        changes.groupBy(ENTRY_COLUMNS)
        .agg(F.sum("sign").alias("net"))
        .filter("net > 0")
        .drop("net")
    )


def _update_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    deltas = changes.select(
        *GROUP,
        F.col("sign").alias("n_documents"),
        (F.col("sign") * F.col("n_tokens")).alias("n_tokens"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return (
        totals.unionByName(deltas).groupBy(GROUP).agg(*sums).filter("n_documents > 0")
    )
