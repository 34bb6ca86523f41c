"""Token totals by source, language and tokenizer version, kept up to date by changes.

Each batch of changes turns into signed differences: an inserted document adds
its tokens, a deleted one takes back what it had added, and a revised one does
both.  The differences are added to the stored totals, so history is never summed
again.  A batch becomes visible only as a whole, and one that was committed before
is skipped, so a delivery can be retried without counting twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import saved
from fraudlens.sources.store import TableStore

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


class TokenCounts:
    """Stored totals, and beside them what each document last added to them.

    One small record names the last batch, its totals and the document tables, one
    for each batch; writing it commits the batch.  Batches are numbered from 1 and
    committed in order, one at a time.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def _committed(self) -> dict:
        if self.store.exists("committed"):
            return self.store.load_json("committed")
        return {"batch": 0, "totals": None, "documents": []}

    def _held(self, changed: DataFrame, tables: list[str], tokenizer: str) -> DataFrame:
        """What the changed documents had added before, taken from their latest entry.

        Document tables are sorted by id, so Spark skips the parts of them whose ids
        lie outside the range of the changed ones, as with newly numbered documents.
        """
        first, last = changed.agg(F.min("doc_id"), F.max("doc_id")).first()
        entries = self.store.spark.read.parquet(*tables)
        entries = entries.where(F.col("doc_id").between(first, last) & (F.col("tokenizer") == tokenizer))
        entries = entries.join(changed.select("doc_id"), "doc_id", "left_semi")
        entry = F.struct("batch", "deleted", *GROUP, "n_tokens")
        latest = entries.groupBy("doc_id").agg(F.max_by(entry, "batch").alias("entry"))
        return latest.select("entry.*").where("not deleted")

    def commit(self, batch: int, changes: DataFrame, n_tokens: Column, tokenizer: str) -> bool:
        """Apply changes with ``doc_id``, ``source``, ``lang``, ``deleted`` and what is counted.

        ``n_tokens`` gives a row's token count (null: 0).  A document that is there
        already is replaced.  If rows share an id, one of them counts, a deletion
        before others; rows without an id are ignored.  Returns False, having done
        nothing, if the batch was committed before.
        """
        committed = self._committed()
        if batch <= committed["batch"]:
            return False
        if batch != committed["batch"] + 1:
            raise ValueError(f"batch {committed['batch'] + 1} comes next, not {batch}")
        row = F.struct(
            F.coalesce("deleted", F.lit(False)).alias("deleted"),
            "source",
            "lang",
            F.coalesce(n_tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        )
        # Stored before they are sorted, so that nothing is tokenized twice.
        rows = saved(changes.where("doc_id is not null").select("doc_id", row.alias("row")))
        documents = rows.groupBy("doc_id").agg(F.max("row").alias("row")).select(
            "doc_id", "row.*", F.lit(tokenizer).alias("tokenizer"), F.lit(batch).alias("batch")
        )
        path = self.store.replace(
            f"documents_{batch}", documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        )
        changed = self.store.spark.read.parquet(path)

        differences = changed.where("not deleted").select(
            *GROUP, F.lit(1).cast("long").alias("n_documents"), "n_tokens"
        )
        if committed["documents"] and not changed.isEmpty():
            held = self._held(changed, committed["documents"], tokenizer)
            differences = differences.union(
                held.select(*GROUP, F.lit(-1).cast("long"), -F.col("n_tokens"))
            )
        totals = self.totals().union(differences).groupBy(*GROUP)
        totals = totals.agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        record = {
            "batch": batch,
            "totals": self.store.replace("totals", totals.where("n_documents != 0")),
            "documents": [*committed["documents"], path],
        }
        self.store.save_json("committed", record)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer that has any."""
        path = self._committed()["totals"]
        if path is None:
            return self.store.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.store.spark.read.schema(TOTALS_SCHEMA).parquet(path)
