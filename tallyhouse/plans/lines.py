"""Transform raw extracts into clean order lines.

A clean line is an order row joined to its customer, material and fulfillment rows, with all values trimmed and
typed, invalid rows dropped, duplicates removed and measures derived. Master tables are joined on raw, untrimmed
ids, so a padded id does not match its master row and produces a line with null attributes.

Joining before cleaning would parse each master row once per order and multiply duplicates across the join.
Each extract is therefore cleaned separately, and orders are joined only to deduplicated rows. Orders are shuffled
once, into line key ranges, and are then deduplicated and joined to the other extracts within each range.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnull,
    raise_error,
    when,
    xxhash64,
)

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.hashing import fingerprint
from tallyhouse.functions.measures import money_measures, shipping_days
from tallyhouse.functions.parsing import (
    as_date,
    as_identifier,
    as_number,
    as_text,
    unless_missing,
)
from tallyhouse.operators.cleaning import filter_parsed, nullify_missing, parse_columns
from tallyhouse.operators.dedup import VERSION, deduplicate_versions
from tallyhouse.operators.key_ranges import RANGE_COLUMN, KeyRanges, join_in_ranges
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    DATE_COLUMNS,
    EXTRACTS,
    FULFILLMENT,
    JOINED_EXTRACTS,
    LINE_KEY,
    MATERIAL_ATTRIBUTES,
    NUMBER_COLUMNS,
)
from tallyhouse.sources.extracts import Extracts

_COLUMN_PARSERS = (
    dict.fromkeys(JOINED_EXTRACTS, as_text)
    | dict.fromkeys(DATE_COLUMNS, as_date)
    | dict.fromkeys(NUMBER_COLUMNS, as_number)
    | dict.fromkeys(LINE_KEY, as_identifier)
)

_ORDER_VERSION = "order_version"

# Rejection rules for typed order rows. The first matching rule determines the reason.
COMPLETENESS_RULES = {
    "no_document": "sales_document IS NULL",
    "bad_date": "order_date IS NULL",
    "bad_quantity": "order_quantity IS NULL",
    "bad_price": "net_unit_price IS NULL",
}
RANGE_RULES = {
    "quantity_range": "order_quantity <= 0",
    "price_range": "net_unit_price < 0",
    "discount_range": "discount_pct < 0 OR discount_pct > 1",
}


class MasterSpec(NamedTuple):
    """Definition of a master data extract: its table, the id column that orders reference, and its attributes."""

    table: str
    id: str
    attributes: tuple[str, ...]

    @property
    def raw_id(self) -> str:
        """The name of the untrimmed id column, which is the join key between orders and the master table."""
        return f"raw_{self.id}"

    @property
    def version(self) -> str:
        """The name of the version column, which distinguishes conflicting rows with the same id."""
        return f"version_of_{self.id}"


CUSTOMER_MASTER = MasterSpec("erp_customers", "sold_to_customer", CUSTOMER_ATTRIBUTES)
MATERIAL_MASTER = MasterSpec("erp_materials", "material_id", MATERIAL_ATTRIBUTES)
MASTERS = (CUSTOMER_MASTER, MATERIAL_MASTER)
_RAW_IDS = tuple(master.raw_id for master in MASTERS)


def staging_lines(extracts: Extracts) -> DataFrame:
    """Left-join each raw order row to all matching customer, material and fulfillment rows.

    Missing values become null but nothing else is cleaned, so the result shows how the joins affect the raw data.
    """
    raw = {
        name: nullify_missing(table.select(*EXTRACTS[name]))
        for name, table in extracts.checked().by_name().items()
    }
    ranges = KeyRanges(raw["erp_orders"], LINE_KEY, raw["erp_fulfillment"])
    ranged_orders = ranges.dealt(raw["erp_orders"], fingerprint(EXTRACTS["erp_orders"]))
    deliveries = ranges.gathered(ranges.repeated(raw["erp_fulfillment"]), whole=True)
    lines = join_in_ranges(
        ranges.gathered(ranged_orders, whole=True),
        deliveries.hint("merge"),
        LINE_KEY,
        "left",
    )
    for master in MASTERS:
        lines = ranges.look_up(
            lines, ranged_orders, raw[master.table], [master.id], whole=True
        )
    return lines.select(*JOINED_EXTRACTS)


def typed_values(df: DataFrame) -> DataFrame:
    """Trim and parse any extract columns that are strings. Other columns pass through.

    Missing or unparseable values become null, except for the discount, which defaults to 0.
    """
    string_columns = (
        name
        for name, data_type in df.dtypes
        if name in _COLUMN_PARSERS and data_type == "string"
    )
    typed = parse_columns(df, {name: _COLUMN_PARSERS[name] for name in string_columns})
    return (
        typed.fillna({"discount_pct": 0.0}) if "discount_pct" in df.columns else typed
    )


def rejection_reason() -> Column:
    """Return a typed order row's rejection reason, or null if valid. Unknown customers and materials are allowed."""
    cases = " ".join(
        f"WHEN {rule} THEN '{reason}'"
        for reason, rule in (COMPLETENESS_RULES | RANGE_RULES).items()
    )
    return expr(f"CASE {cases} END")


def with_raw_ids(df: DataFrame, masters: Sequence[MasterSpec] = MASTERS) -> DataFrame:
    """Copy the master ids into separate columns to preserve their raw values before trimming."""
    return df.selectExpr(
        "*", *(f"{unless_missing(master.id)} AS {master.raw_id}" for master in masters)
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """The typed order rows that are kept, copies included. The job fails on one without an item number.

    Whatever needs only distinct order values can start here, and spare the joins of ``clean_lines``.
    """
    item_error = raise_error(
        format_string(
            "sales document %d has a line without an item number", "sales_document"
        )
    )
    is_valid = (
        when(rejection_reason().isNotNull(), False)
        .when(isnull("sales_document_item"), item_error)
        .otherwise(True)
    )
    return filter_parsed(typed_values(orders), is_valid)


def clean_master_rows(df: DataFrame, master: MasterSpec) -> DataFrame:
    """Clean a master table or its change records, dropping rows with a missing id."""
    return filter_parsed(typed_values(df), col(master.id).isNotNull())


def master_versions(extracts: Extracts, master: MasterSpec) -> DataFrame:
    """Return the distinct cleaned attributes for each raw id.

    A row whose attributes are all null gets a null version, just like an unmatched row in a left join.
    """
    master_rows = extracts.by_name()[master.table].select(master.id, *master.attributes)
    version = when(
        coalesce(*master.attributes).isNotNull(), fingerprint(master.attributes)
    )
    cleaned = typed_values(
        with_raw_ids(master_rows, [master]).drop(master.id)
    ).withColumn(master.version, version)
    return cleaned.dropDuplicates([master.raw_id, master.version])


def prepare_orders_for_join(extracts: Extracts) -> DataFrame:
    """Return the valid order rows with their raw ids."""
    return valid_orders(with_raw_ids(extracts.checked().orders))


def compute_line_ranges(orders: DataFrame, fulfillment: DataFrame) -> KeyRanges:
    """Compute the line key ranges used to co-partition order and fulfillment rows."""
    return KeyRanges(
        typed_values(orders.select(*LINE_KEY)),
        LINE_KEY,
        typed_values(fulfillment.select(*LINE_KEY)),
    )


def _order_version(orders: DataFrame) -> Column:
    """Return the fingerprint of all cleaned values in a row from ``prepare_orders_for_join``."""
    if _ORDER_VERSION in orders.columns:
        return col(_ORDER_VERSION)
    return fingerprint(orders.drop(RANGE_COLUMN, *_RAW_IDS).columns)


def _deduplicate_hot_keys(
    df: DataFrame, ranges: KeyRanges, dedup_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate hot keys early, since hashing cannot spread identical rows across ranges.

    Other keys are deduplicated later, within their range.
    """
    if not ranges.has_hot_keys:
        return df
    is_hot = ranges.is_hot()
    return df.filter(~is_hot).union(
        deduplicate_versions(df.filter(is_hot), LINE_KEY, dedup_columns).drop(VERSION)
    )


def assign_order_ranges(orders: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Assign a range to each row from ``prepare_orders_for_join``. Rows identical after cleaning share a range."""
    dedup_columns = (
        [_ORDER_VERSION, *_RAW_IDS] if _ORDER_VERSION in orders.columns else None
    )
    return ranges.dealt(
        _deduplicate_hot_keys(orders, ranges, dedup_columns), _order_version(orders)
    )


def deduplicate_orders(
    ranged_orders: DataFrame, ranges: KeyRanges, whole: bool = False
) -> DataFrame:
    """Shuffle the output of ``assign_order_ranges`` by range and remove duplicates.

    Rows with different raw ids are all retained, so that each can be joined to its own master rows.
    """
    orders = ranges.gathered(ranged_orders, whole).withColumn(
        _ORDER_VERSION, _order_version(ranged_orders)
    )
    return first_per_group(
        orders, [*LINE_KEY, RANGE_COLUMN, _ORDER_VERSION, *_RAW_IDS], LINE_KEY
    )


class LineLayout:
    """The range partitioning used to clean order lines and join other tables to them.

    Set ``whole`` if the job reads all or nearly all columns. Every column is then shuffled, in compressed batches.
    """

    def __init__(self, extracts: Extracts, whole: bool = False) -> None:
        orders = prepare_orders_for_join(extracts)
        self.whole = whole
        self.ranges = compute_line_ranges(extracts.orders, extracts.fulfillment)
        # Compute the version before the shuffle so that unused columns can be pruned.
        versioned = (
            orders
            if whole
            else orders.withColumn(_ORDER_VERSION, _order_version(orders))
        )
        self.dealt = assign_order_ranges(versioned, self.ranges)
        # Without hot keys, the line key alone determines the range, so listing ids needs no date or amount parsing.
        unvalidated_orders = typed_values(with_raw_ids(extracts.orders))
        self._ids = (
            self.dealt
            if self.ranges.has_hot_keys
            else self.ranges.dealt(unvalidated_orders)
        )

    def look_up(
        self, lines: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join range-partitioned lines to a lookup table on raw ids or cleaned order columns."""
        return self.ranges.look_up(lines, self._ids, table, keys, self.whole)


def join_order_masters(
    extracts: Extracts, layout: LineLayout | None = None
) -> DataFrame:
    """Join deduplicated orders to customer and material attributes, keeping the range column if given a ``layout``."""
    if layout is None:
        orders_only_layout = LineLayout(
            extracts._replace(fulfillment=extracts.fulfillment.limit(0))
        )
        return join_order_masters(extracts, orders_only_layout).drop(RANGE_COLUMN)
    orders = deduplicate_orders(layout.dealt, layout.ranges, layout.whole)
    for master in MASTERS:
        orders = layout.look_up(
            orders, master_versions(extracts, master), [master.raw_id]
        )
    return orders.drop(*_RAW_IDS)


def finalize_lines(
    orders: DataFrame,
    master_columns: Sequence[str],
    fulfillment: DataFrame,
    ranges: KeyRanges,
    whole: bool = False,
) -> DataFrame:
    """Drop duplicates left after ``deduplicate_orders``, join the distinct fulfillment rows and derive measures.

    ``master_columns`` represent the customer and material during deduplication. ``line_version`` distinguishes
    output rows with the same document and item. Orders keep their range partitioning. Unless ``whole`` is set,
    fulfillment rows are fingerprinted before the shuffle so that unused columns can be pruned.
    """
    keys = [*LINE_KEY, RANGE_COLUMN]
    version = {"_delivery": fingerprint(FULFILLMENT)}
    versioned = orders.withColumn(
        VERSION, fingerprint([_ORDER_VERSION, *master_columns])
    ).drop(_ORDER_VERSION)
    deliveries = typed_values(fulfillment.select(*FULFILLMENT)).withColumns(version)
    ranged = ranges.repeated(_deduplicate_hot_keys(deliveries, ranges, ["_delivery"]))
    shuffled = (
        ranges.gathered(ranged.drop("_delivery"), whole).withColumns(version)
        if whole
        else ranges.gathered(ranged)
    )
    deliveries = first_per_group(shuffled, [*keys, "_delivery"], keys)
    # Force a sort-merge join: both sides scale with the orders, but the planner can underestimate the pruned side.
    lines = first_per_group(versioned, [*keys, VERSION], keys).join(
        deliveries.hint("merge"), keys, "left"
    )
    derived_columns = {
        "date_key": date_key("order_date"),
        **money_measures(),
        "shipping_days": shipping_days(),
    }
    line_version = {"line_version": xxhash64(VERSION, "_delivery")}
    return lines.withColumns(derived_columns | line_version).drop(VERSION, "_delivery")


def build_versioned_lines(
    extracts: Extracts, layout: LineLayout | None = None, whole: bool = False
) -> DataFrame:
    """Build ``clean_lines`` with ``line_version``, so that jobs can identify a line without storing the full row."""
    if layout is None:
        return build_versioned_lines(extracts, LineLayout(extracts, whole)).drop(
            RANGE_COLUMN
        )
    orders = join_order_masters(extracts, layout)
    versions = [master.version for master in MASTERS]
    return finalize_lines(
        orders, versions, extracts.fulfillment, layout.ranges, layout.whole
    ).drop(*versions)


def clean_lines(
    extracts: Extracts, layout: LineLayout | None = None, whole: bool = False
) -> DataFrame:
    """Return the valid, deduplicated lines with their master data, delivery data and measures.

    Rows that share a document and item but differ elsewhere are all retained. Extra order columns pass through and
    are compared during deduplication. The result is range-partitioned by document and item, in ascending order.
    If the ``layout`` of these extracts is given, the range column is kept for downstream joins. Otherwise a new
    layout is created; see ``LineLayout`` for ``whole``.
    """
    lines = build_versioned_lines(extracts, layout, whole).drop("line_version")
    return lines.selectExpr(
        *JOINED_EXTRACTS, f"* EXCEPT ({', '.join(JOINED_EXTRACTS)})"
    )
