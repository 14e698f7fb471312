"""Admin history for each group.

The admin link is append-only and its satellite flags every row as an admin, so neither
distinguishes the current admin from a former one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.sources.staging import Staging


def build_admin_tenures(staging: Staging) -> DataFrame:
    """Build one row per group and run of consecutive deliveries with the same admin.

    ``valid_to`` is null for an open tenure. If a delivery lists several admins, the highest id is
    used, as in ``current_groups``. A delivery with no admin for the group ends the tenure, and one
    that omits the group has no effect.
    """
    admins_df = staging.groups.groupBy("id", "batch_dt").agg(F.max("admin_id"))
    admins_df = admins_df.toDF("group_id", "valid_from", "admin_id")

    # Each window partition has one row per delivery, even if the group has duplicate rows.
    group_window = Window.partitionBy("group_id").orderBy("valid_from")
    return (
        admins_df.withColumn("previous_id", F.lag("admin_id").over(group_window))
        .filter(~F.equal_null("admin_id", "previous_id"))
        .withColumn("valid_to", F.lead("valid_from").over(group_window))
        .dropna(subset="admin_id")
        .select("group_id", "admin_id", "valid_from", "valid_to")
    )
