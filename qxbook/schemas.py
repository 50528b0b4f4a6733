"""Declarative schemas, keys and constraints for a life insurer's tables.

Parquet enforces no constraints, so ``operators.constraints`` turns these declarations into checks.
"""

from dataclasses import dataclass, replace

GENDERS = ("Male", "Female")
RISK_CLASSES = PREFERRED, STANDARD, SUBSTANDARD = (
    "Preferred",
    "Standard",
    "Substandard",
)
STATUSES = ACTIVE, EXPIRED, CLAIMED = ("Active", "Expired", "Claimed")

YOUNGEST_HOLDER, OLDEST_HOLDER = 18, 80
HOLDER_AGES = range(YOUNGEST_HOLDER, OLDEST_HOLDER + 1)


@dataclass(frozen=True)
class FieldSpec:
    """A column definition and its constraints.

    ``max_length`` and ``money_digits`` (digits before the decimal point) are the size limits of the
    strict schema. They apply to incoming records, but not to rows that are already stored.
    """

    name: str
    dtype: str
    required: bool = True
    allowed: tuple[str, ...] = ()
    default: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    above: float | None = None
    below: float | None = None
    max_length: int | None = None
    money_digits: int | None = None

    @property
    def strict_dtype(self) -> str:
        """The data type in the strict schema, where monetary amounts are decimals of scale 2."""
        return (
            f"decimal({self.money_digits + 2},2)" if self.money_digits else self.dtype
        )


@dataclass(frozen=True)
class Table:
    """A table's name, columns and primary key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[FieldSpec, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)

    def without_capacities(self) -> "Table":
        """Return a copy without string length and money digit limits, for checking stored rows."""
        fields = (
            replace(field, max_length=None, money_digits=None) for field in self.fields
        )
        return replace(self, fields=tuple(fields))


@dataclass(frozen=True)
class IdSequence:
    """A sequence of IDs made of a prefix, a hyphen and an incrementing number."""

    column: str
    prefix: str
    first_number: int


POLICY_IDS = IdSequence("policy_id", "POL", 1001)
CLAIM_IDS = IdSequence("claim_id", "CLM", 2001)

LIFE_TABLE = Table(
    "mortality_life_table",
    key=("age", "gender", "is_smoker"),
    fields=(
        FieldSpec("age", "int"),
        FieldSpec("gender", "string", allowed=GENDERS),
        FieldSpec("is_smoker", "boolean"),
        FieldSpec("qx", "double", at_least=0, at_most=1),
        FieldSpec("ex", "double", at_least=0),
    ),
)

POLICIES = Table(
    "policies",
    key=("policy_id",),
    fields=(
        FieldSpec("policy_id", "string", max_length=50),
        FieldSpec("holder_name", "string", max_length=100),
        FieldSpec("holder_age", "int", at_least=YOUNGEST_HOLDER, at_most=OLDEST_HOLDER),
        FieldSpec("holder_gender", "string", allowed=GENDERS),
        FieldSpec("is_smoker", "boolean"),
        FieldSpec("sum_assured", "double", above=0, money_digits=10),
        FieldSpec("annual_premium", "double", above=0, money_digits=8),
        FieldSpec("risk_class", "string", allowed=RISK_CLASSES),
        FieldSpec("status", "string", required=False, allowed=STATUSES, default=ACTIVE),
    ),
)

CLAIMS = Table(
    "claims",
    key=("claim_id",),
    fields=(
        FieldSpec("claim_id", "string", max_length=50),
        FieldSpec("policy_id", "string", max_length=50),
        FieldSpec("claim_amount", "double", above=0, money_digits=10),
        FieldSpec("accident_date", "date"),
        FieldSpec("report_delay_days", "int", at_least=0),
    ),
)

STORED_TABLES = (LIFE_TABLE, POLICIES, CLAIMS)


def _define_intake_table(name: str, id_col: str, *fields: FieldSpec) -> Table:
    """Define an input table keyed by ``id_col``. Redeliveries are exact duplicates, ID included."""
    return Table(name, key=(id_col,), fields=(FieldSpec(id_col, "bigint"), *fields))


def _as_string_fields(table: Table) -> list[FieldSpec]:
    return [FieldSpec(name, "string", required=False) for name in table.columns]


APPLICANTS = _define_intake_table(
    "applicants",
    "application_id",
    FieldSpec("holder_name", "string", max_length=100),
    FieldSpec("holder_age", "int", at_least=YOUNGEST_HOLDER, at_most=OLDEST_HOLDER),
    FieldSpec("holder_gender", "string", allowed=GENDERS),
    FieldSpec("is_smoker", "int", at_least=0, at_most=1),
    FieldSpec("sum_assured", "double", above=0, below=1e10),
    FieldSpec("submitted_at", "timestamp", required=False),
)

DEATH_NOTICES = _define_intake_table(
    "death_notices",
    "notice_id",
    FieldSpec("policy_id", "string"),
    FieldSpec("accident_date", "date"),
    FieldSpec("report_delay_days", "int", at_least=0),
    FieldSpec("notified_at", "timestamp", required=False),
)

STATUS_CHANGES = _define_intake_table(
    "status_changes",
    "change_id",
    FieldSpec("policy_id", "string"),
    FieldSpec("new_status", "string", allowed=STATUSES),
    FieldSpec("changed_at", "timestamp"),
)

POLICY_REMOVALS = _define_intake_table(
    "policy_removals",
    "request_id",
    FieldSpec("policy_id", "string"),
    FieldSpec("requested_at", "timestamp", required=False),
)

POLICY_FEED = _define_intake_table(
    "policy_feed",
    "row_id",
    FieldSpec("batch_id", "bigint"),
    FieldSpec("sent_at", "timestamp"),
    *_as_string_fields(POLICIES),
)
CLAIM_FEED = _define_intake_table(
    "claim_feed",
    "row_id",
    FieldSpec("sent_at", "timestamp"),
    *_as_string_fields(CLAIMS),
)
RATE_FEED = _define_intake_table("rate_feed", "row_id", *_as_string_fields(LIFE_TABLE))
DUMP_LINES = _define_intake_table(
    "dump_lines", "line_no", FieldSpec("line_text", "string", required=False)
)

# Maps each raw text feed to the stored table it is loaded into.
FEED_TARGET_TABLES = {RATE_FEED: LIFE_TABLE, POLICY_FEED: POLICIES, CLAIM_FEED: CLAIMS}

INPUT_TABLES = (
    *STORED_TABLES,
    APPLICANTS,
    DEATH_NOTICES,
    STATUS_CHANGES,
    POLICY_REMOVALS,
    *FEED_TARGET_TABLES,
    DUMP_LINES,
)
