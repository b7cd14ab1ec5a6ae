"""Erasing personal data from a table's whole history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.changes import dedupe_changes, version_order

PERSONAL_FIELDS = ("name", "email")


def redact_deleted_customers(log: DataFrame, fields: Sequence[str] = PERSONAL_FIELDS) -> DataFrame:
    """The change log, each change once, without the personal data of customers that no longer exist.

    A customer no longer exists if the last change of the customer's own row is a
    delete.  Then ``fields`` are NULL in both images of all changes of that row.  Everything
    else is as before, so the state at any instant has the same keys, and redacting twice changes nothing more.

    Orders carry no personal data and share their customer's partition key, so only
    customer rows meet the list of deleted customers: a customer with very many orders costs no more than any other.
    """
    own_row = (F.col("PK") == F.col("SK")) & F.col("PK").startswith("CUSTOMER#")
    customers = log.where(own_row)
    last = customers.groupBy("PK").agg(F.max_by(F.col("NewImage").isNull(), version_order()).alias("deleted"))
    deleted = last.where("deleted").select("PK", "deleted")
    customers = customers.join(deleted, "PK", "left")
    for image in ("OldImage", "NewImage"):
        redacted = F.col(image)
        for field in fields:
            redacted = redacted.withField(field, F.lit(None).cast(log.schema[image].dataType[field].dataType))
        customers = customers.withColumn(image, F.when(F.col("deleted"), redacted).otherwise(F.col(image)))
    rest = log.where(~F.coalesce(own_row, F.lit(False)))
    return dedupe_changes(customers.select(log.columns).unionByName(rest))
