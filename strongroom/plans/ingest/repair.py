"""Recovery of messages rejected because their text contains unescaped commas."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.line_format import DELIMITER
from strongroom.functions.text import strip_quotes
from strongroom.model.entities import DIALOGS
from strongroom.operators.parsing import get_rejected_rows, split_lines, validate_fields
from strongroom.plans.ingest.load import stage_accepted
from strongroom.sources.warehouse import Warehouse

UNREPAIRABLE_DIALOGS = replace(DIALOGS.rejects_table, name="dialogs_beyond_repair")


def parse_with_unescaped_commas(lines_df: DataFrame) -> DataFrame:
    """Parse dialog lines, merging any extra fields into the message.

    The message is the only free-text field, so the fields before it can be indexed from the left
    and those after it from the right. If the exporter quoted it, the quotes are removed.
    """
    num_leading = DIALOGS.field_names.index("message")
    num_trailing = len(DIALOGS.fields) - num_leading - 1
    num_parts = F.size("fields") - num_leading - num_trailing
    message = strip_quotes(
        F.array_join(F.slice("fields", num_leading + 1, num_parts), DELIMITER)
    )
    repaired_fields = F.concat(
        F.slice("fields", 1, num_leading),
        F.array(message),
        F.slice("fields", -num_trailing, num_trailing),
    )
    fields = F.when(num_parts > 1, repaired_fields).otherwise(F.col("fields"))
    return validate_fields(split_lines(lines_df).withColumn("fields", fields), DIALOGS)


def repair_dialogs(warehouse: Warehouse, batch: str, batch_dt: datetime) -> DataFrame:
    """Reparse one batch's rejects, then stage and return the recovered rows.

    Lines that still fail validation are written to ``dialogs_beyond_repair``.
    """
    rejects_df = warehouse.table(DIALOGS.rejects_table).read_batch(batch)
    parsed_df = parse_with_unescaped_commas(rejects_df.drop("field_count", "reason"))
    repair_batch = f"{batch}-repair"
    steps = [
        partial(stage_accepted, warehouse, DIALOGS, parsed_df, repair_batch, batch_dt),
        partial(
            warehouse.table(UNREPAIRABLE_DIALOGS).append,
            get_rejected_rows(parsed_df),
            repair_batch,
        ),
    ]
    run_concurrently(warehouse.spark, steps)
    return warehouse.table(DIALOGS.staging_table).read_batch(repair_batch)
