"""Load branch office order files into a stored star schema and reconcile every file and record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tallyhouse.changes.incremental import ADDED_ORDERS, StarLoad
from tallyhouse.functions.measures import total
from tallyhouse.operators.dedup import filter_new_versions
from tallyhouse.operators.joins import build_key_prefilter
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.plans.lines import clean_lines, rejection_reason, typed_values
from tallyhouse.schemas import FULFILLMENT, LINE_KEY, ORDERS
from tallyhouse.session import in_parallel
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.order_files import REJECTED_TABLE, split_files_by_status
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

FILE_RECONCILIATION_TABLE = "file_accounts"
REJECTED_RECORD_TABLE = "rejected_records"


def _deduplicate_records(
    valid_records: DataFrame, extracts: Extracts, store: TableStore
) -> DataFrame:
    """Deduplicate records absent from the extract, keeping the previously loaded copy or else the first (``is_new``)."""
    keys = valid_records.select(*LINE_KEY)
    prefilter = build_key_prefilter(keys)
    extract_orders = typed_values(
        BloomFilter(keys).caught(prefilter(extracts.orders)).select(*ORDERS)
    )
    records = filter_new_versions(
        valid_records, extract_orders, LINE_KEY, compared=list(ORDERS)
    ).withColumn("is_new", lit(True))
    if ADDED_ORDERS in store.tables:
        records = records.unionByName(
            prefilter(store.read(ADDED_ORDERS)).withColumn("is_new", lit(False))
        )
    return first_per_group(records, list(ORDERS), ["is_new", "file_id", "record_no"])


def load_branch_orders(
    order_files: DataFrame, extracts: Extracts, star_dir: str
) -> DataFrame:
    """Load order files into the star schema built from ``extracts`` and return a reconciliation row per file.

    A record is rejected if it has no item number or fails line validation. It is a duplicate if it equals an extract
    row or an earlier record; otherwise it is loaded. Invalid files and rejected records are quarantined with a reason
    and published together with the reconciliation table and the star schema. Loading a file is idempotent.
    """
    star_load = StarLoad(extracts, star_dir)
    file_statuses, records, rejected_files = split_files_by_status(order_files)
    reason = coalesce(
        rejection_reason(), when(isnull("sales_document_item"), "no_item")
    )
    records = materialize(records.withColumn("reason", reason))
    deduplicated = materialize(
        _deduplicate_records(
            records.filter("reason IS NULL").drop("reason"), extracts, star_load.store
        )
    )
    star_load.add_orders(deduplicated.filter("is_new").drop("is_new"))

    keys = deduplicated.select(*LINE_KEY)
    deliveries = materialize(
        BloomFilter(keys).caught(
            build_key_prefilter(keys)(extracts.fulfillment.select(*FULFILLMENT))
        )
    )
    lines = clean_lines(
        extracts._replace(
            orders=deduplicated.select("file_id", *ORDERS), fulfillment=deliveries
        )
    )
    audit_rows = (
        file_statuses.unionByName(
            records.select("file_id", isnull("reason").alias("is_sound")),
            allowMissingColumns=True,
        )
        .unionByName(
            deduplicated.select("file_id", "record_no"), allowMissingColumns=True
        )
        .unionByName(lines.select("file_id", "amount"), allowMissingColumns=True)
    )
    reconciliation = audit_rows.groupBy("file_id").agg(
        F.max("status").alias("status"),
        count_if(~col("is_sound")).alias("rejected_records"),
        (count_if("is_sound") - count("record_no")).alias("repeated_records"),
        count("record_no").alias("loaded_records"),
        count("amount").alias("fact_rows"),
        total("amount").alias("revenue"),
    )
    reconciliation = materialize(reconciliation.dropna(subset="status"))
    tables = {
        FILE_RECONCILIATION_TABLE: reconciliation,
        REJECTED_TABLE: rejected_files,
        REJECTED_RECORD_TABLE: records.dropna(subset="reason"),
    }
    in_parallel(
        order_files.sparkSession,
        lambda table: star_load.store.upsert(*table, ["file_id"]),
        tables.items(),
    )
    star_load.publish()
    return reconciliation
