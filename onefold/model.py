"""Schema definitions for the four business entities, their inputs and the audit tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
ID_LIST = "array<bigint>"
# Columns that are summed to give their table's control total.
CONTROL_AMOUNTS = ("total", "line_total")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and primary key.

    ``tally`` is a SQL expression to sum, and ``counter`` is a column whose values increase across runs.
    ``records`` lists the string columns that hold a serialized record.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    tally: str | None = None
    counter: str | None = None
    records: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def extended(self, **types: str) -> Table:
        """Return the same table with additional columns, which read as null from files that lack them."""
        return replace(self, types=self.types | types)


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity migrated from the source to the target.

    ``raw`` and ``clean`` are its fields before and after cleansing, excluding the id. ``label`` and
    ``noun`` name the table and a single row in audits and error reports. Duplicates of a ``merged``
    entity are consolidated into one master record. The remaining attributes are target constraints:
    narrower numeric types, maximum string lengths, required columns and unique columns.
    """

    name: str
    label: str
    noun: str
    raw: dict[str, str]
    clean: dict[str, str]
    target_types: dict[str, str]
    widths: dict[str, int]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    merged: bool = False
    parents: tuple[Entity, ...] = ()

    @property
    def plural(self) -> str:
        return f"{self.name}s"

    @property
    def id(self) -> str:
        """The name of the stable source id column."""
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        """The name of the target's surrogate key column."""
        return f"{self.name}_key"

    @property
    def links(self) -> list[list[str]]:
        """The join key columns for each parent entity."""
        return [[parent.id] for parent in self.parents]

    @property
    def amounts(self) -> list[str]:
        return [column for column, data_type in self.raw.items() if data_type == MONEY]

    @property
    def control_amount(self) -> str | None:
        """The column whose sum the migration must preserve, if any."""
        return next((column for column in CONTROL_AMOUNTS if column in self.raw), None)

    @property
    def source(self) -> Table:
        types = {self.id: ID, **self.raw, "created_at": TIME, "updated_at": TIME}
        return Table(f"src_{self.plural}", types, (self.id,), self.control_amount)

    @property
    def transformed(self) -> Table:
        member_fields = {"source_ids": ID_LIST} if self.merged else {}
        source_parent_fields = {
            f"source_{parent.id}": ID for parent in self.parents if parent.merged
        }
        return Table(
            self.plural,
            {self.id: ID, **self.clean, **member_fields, **source_parent_fields},
            (self.id,),
        )

    @property
    def target(self) -> Table:
        types = {self.id: ID, self.key: ID}
        for column, data_type in (self.clean | self.target_types).items():
            types |= {column: data_type} | {
                parent.key: ID for parent in self.parents if parent.id == column
            }
        types |= {"source_ids": ID_LIST} if self.merged else {}
        types |= {"loaded_at": TIME, "updated_at": TIME}
        return Table(
            f"dst_{self.plural}",
            types,
            (self.id,),
            self.control_amount,
            counter=self.key,
        )


def _text_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, TEXT)


_CUSTOMER_FIELDS = _text_columns(
    "doc_no", "first_name", "last_name", "email", "phone", "address", "city"
)
_PRODUCT_FIELDS = _text_columns("product_code", "product_name", "category") | {
    "price": MONEY
}
_INVOICE_AMOUNT_FIELDS = {"subtotal": MONEY, "tax": MONEY, "total": MONEY}
_LINE_FIELDS = {
    "invoice_id": ID,
    "product_id": ID,
    "quantity": "int",
    "unit_price": MONEY,
    "discount": MONEY,
    "line_total": MONEY,
}

CUSTOMERS = Entity(
    name="customer",
    label="clientes",
    noun="cliente",
    raw=_CUSTOMER_FIELDS
    | _text_columns("birth_text", "registered_text", "status_text"),
    clean=_CUSTOMER_FIELDS
    | {"birth_date": "date", "registered_date": "date", "status": TEXT},
    target_types={},
    widths={
        "doc_no": 50,
        "first_name": 200,
        "last_name": 200,
        "email": 200,
        "phone": 50,
        "address": 300,
        "city": 100,
    },
    unique=("doc_no", "email"),
    merged=True,
)
PRODUCTS = Entity(
    name="product",
    label="productos",
    noun="producto",
    raw=_PRODUCT_FIELDS | {"status_text": TEXT},
    clean=_PRODUCT_FIELDS | {"status": TEXT},
    target_types={"price": "decimal(12,2)"},
    widths={"product_code": 50, "product_name": 200, "category": 100},
    required=("product_code",),
    unique=("product_code",),
    merged=True,
)
INVOICES = Entity(
    name="invoice",
    label="facturas",
    noun="factura",
    raw={
        "invoice_no": TEXT,
        "customer_id": ID,
        "issued_text": TEXT,
        "status_text": TEXT,
    }
    | _INVOICE_AMOUNT_FIELDS,
    clean={"invoice_no": TEXT, "customer_id": ID, "issued_date": "date", "status": TEXT}
    | _INVOICE_AMOUNT_FIELDS,
    target_types=dict.fromkeys(_INVOICE_AMOUNT_FIELDS, "decimal(14,2)"),
    widths={"invoice_no": 50},
    required=("invoice_no", *_INVOICE_AMOUNT_FIELDS),
    unique=("invoice_no",),
    parents=(CUSTOMERS,),
)
LINES = Entity(
    name="line",
    label="detalles",
    noun="detalle",
    raw=_LINE_FIELDS,
    clean=_LINE_FIELDS,
    target_types={
        "quantity": "decimal(12,2)",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(12,2)",
        "line_total": "decimal(14,2)",
    },
    widths={},
    required=("quantity", "unit_price", "discount", "line_total"),
    parents=(INVOICES, PRODUCTS),
)

# In dependency order: parents before children.
ENTITIES = (CUSTOMERS, PRODUCTS, INVOICES, LINES)
# Foreign keys as (child, parent) pairs, keyed by a name such as "line_product".
RELATIONS = {
    f"{child.name}_{parent.name}": (child, parent)
    for child in ENTITIES
    for parent in child.parents
}
PARENT_ENTITIES = tuple(parent for _, parent in RELATIONS.values())

BATCH_FILES = Table(
    "batch_files",
    {
        "batch_id": ID,
        "file_name": TEXT,
        "received_at": TIME,
        "is_full": "boolean",
        "payload": TEXT,
    },
    ("batch_id",),
)
CUSTOMER_FEED = Table(
    "customer_feed",
    {"change_id": ID, "changed_at": TIME, "customer_id": ID, **CUSTOMERS.raw},
)
PAIR_REVIEWS = Table(
    "pair_reviews",
    {
        "review_id": ID,
        "customer_a": ID,
        "customer_b": ID,
        "same_person": "boolean",
        "reviewed_at": TIME,
    },
    ("review_id",),
)
LOAD_LOG = Table(
    "load_log",
    {
        "load_id": ID,
        "started_at": TIME,
        "finished_at": TIME,
        "file_name": TEXT,
        "payload_hash": TEXT,
        **{f"{entity.plural}_read": "int" for entity in ENTITIES},
        "status": TEXT,
        "error_number": "int",
        "message": TEXT,
    },
    ("load_id",),
)
# Status values of the load log.
LOAD_SUCCEEDED = "EXITOSO"
LOAD_FAILED = "FALLIDO"

QUALITY_ERRORS = Table(
    "quality_errors",
    {
        "entity": TEXT,
        "source_id": ID,
        "field": TEXT,
        "original_value": TEXT,
        "reason": TEXT,
    },
    ("entity", "source_id", "field", "reason"),
)
# The target also retains resolved errors. They are identifiable by updated_at, the last run that detected them.
STORED_ERRORS = QUALITY_ERRORS.extended(updated_at=TIME)
LINEAGE = Table(
    "customer_lineage",
    {
        "customer_id": ID,
        "survivor_id": ID,
        "customer_key": ID,
        "is_survivor": "boolean",
        "updated_at": TIME,
    },
    ("customer_id",),
)
CONSOLIDATIONS = Table(
    "consolidations",
    {"survivor_id": ID, "customer_key": ID, "source_ids": ID_LIST, "group_size": COUNT}
    | {"master_json": TEXT, "updated_at": TIME},
    ("survivor_id",),
    records=("master_json",),
)

_RUN_FIELDS = {"run_id": ID, "run_at": TIME}
REJECTS = Table(
    "load_rejects",
    _RUN_FIELDS
    | {
        "table_name": TEXT,
        "source_id": ID,
        **_text_columns("reason", "cause_column", "cause_value"),
        "holder_id": ID,
    }
    | _text_columns("message", "record_json"),
)
LOAD_AUDIT = Table(
    "load_audit",
    _RUN_FIELDS
    | {"table_name": TEXT}
    | dict.fromkeys(("rows_read", "inserted", "updated", "failed"), COUNT)
    | {"seconds": "decimal(12,3)"},
)
RECONCILIATIONS = Table(
    "reconciliations",
    _RUN_FIELDS
    | {
        "check_name": TEXT,
        "expected": MONEY_SUM,
        "actual": MONEY_SUM,
        "ok": "boolean",
        "description": TEXT,
    },
)
