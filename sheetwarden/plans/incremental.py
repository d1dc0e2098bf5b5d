"""Validate files incrementally, reusing the results for previously validated content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.operators.content import compute_rules_digest, with_content_hash
from sheetwarden.operators.datasets import DATASET_KEY, Datasets
from sheetwarden.operators.findings import explode_findings
from sheetwarden.operators.rules import STANDARD_RULES, Rule
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.validation import failed_rule_names, validate
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.plans.validation import open_datasets
from sheetwarden.sources.keyed import KeyedTable, TableFamily
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize, scratch_scope


class IncrementalValidation:
    """Maintains the following tables under `output`:

    * `judged["verdicts"]`, `judged["findings"]` and `judged["violations"]`: the results for each
      `content` hash from `with_content_hash`. `judged_file_id` is the file that was validated.
    * `files`: each file's content hash and verdict, and whether it was `reused` from another file.
    * `loads`: the number of files validated (`judged`) and `reused` per `load_no`.

    The content hash covers the specs, the rules and `options.validator_version`, so findings are
    never reused if any of these differ.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        options: Options = DEFAULT_OPTIONS,
        rules: Sequence[Rule] = STANDARD_RULES,
    ) -> None:
        self._warehouse = warehouse
        self._options = options
        self._rules = rules
        self._rules_digest = compute_rules_digest(rules, options.validator_version)
        self.judged = TableFamily(
            warehouse.spark, output, head="verdicts", key=["content"]
        )
        self.files = KeyedTable(warehouse.spark, output, "files", ["file_id"])
        self.loads = KeyedTable(
            warehouse.spark, output, "loads", ["load_no"], buckets=1
        )

    def load(self, files: DataFrame, load_no: int | None = None) -> None:
        """Record a verdict for each of `files`, validating one file per new content hash.

        Rerunning a load completes it if it was interrupted and is otherwise a no-op. A workbook
        that runs out of memory gets no verdict, so a rerun retries it.
        """
        load_no_col = F.lit(self._next_load() if load_no is None else load_no).cast(
            "bigint"
        )
        with scratch_scope():
            datasets = open_datasets(self._warehouse, files, copy_rows=False)
            hashed = with_content_hash(datasets, self._rules_digest).withColumn(
                "load_no", load_no_col
            )
            incoming = materialize(
                hashed.select(*DATASET_KEY, "issue_key", "content", "load_no")
            )
            existing_verdicts = self.judged.rows_for(incoming, like=incoming)
            unvalidated = lookup_join(
                incoming, existing_verdicts.select("content"), ["content"], "left_anti"
            )
            deduplicated = unvalidated.groupBy("content", "dataset_type").min("file_id")
            self._judge(
                datasets,
                materialize(deduplicated.withColumnRenamed("min(file_id)", "file_id")),
            )

            existing_files = self.files.rows_for(incoming, like=incoming)
            changed = incoming.join(existing_files, ["file_id", "content"], "left_anti")
            verdicts = lookup_join(
                changed, self.judged.rows_for(incoming), ["content"], "inner"
            )
            is_reused = F.col("file_id") != F.col("judged_file_id")
            self.files.upsert(materialize(verdicts.withColumn("reused", is_reused)))

            loaded_files = self.files.rows_for(incoming).where(
                F.col("load_no") == load_no_col
            )
            counts = F.count_if(~is_reused).alias("judged"), F.count_if(
                is_reused
            ).alias("reused")
            self.loads.upsert(loaded_files.agg(load_no_col.alias("load_no"), *counts))

    def findings(self) -> DataFrame:
        """Return the findings for every file, including those reused from another file."""
        files = self.files.current().select("file_id", "content")
        return lookup_join(files, self.judged["findings"], ["content"], "inner").drop(
            "content"
        )

    def _next_load(self) -> int:
        if not self.loads.exists():
            return 0
        return self.loads.current().agg(F.max("load_no")).first()[0] + 1

    def _judge(self, datasets: Datasets, new_files: DataFrame) -> None:
        if self.judged.exists() and new_files.isEmpty():
            return
        file_ids = new_files.select("file_id")
        content_hashes = new_files.select("file_id", "content")
        filtered_warehouse = datasets.warehouse.with_tables(
            dataset_files=new_files.select(*DATASET_KEY),
            sheet_rows=materialize(
                lookup_join(datasets.rows, file_ids, ["file_id"], "left_semi")
            ),
            cleaning_log=lookup_join(
                datasets.cleaning_log, file_ids, ["file_id"], "left_semi"
            ),
        )
        validation = validate(Datasets.open(filtered_warehouse), self._rules)
        runs = materialize(
            validation.runs(self._options).join(content_hashes, "file_id")
        )
        verdicts = runs.select(
            "content",
            F.col("file_id").alias("judged_file_id"),
            "violations",
            failed_rule_names().alias("failed_rules"),
            "success",
        )
        self.judged.replace(
            verdicts=verdicts,
            findings=explode_findings(runs, "content"),
            violations=lookup_join(
                validation.violations, content_hashes, ["file_id"]
            ).drop("file_id"),
        )
