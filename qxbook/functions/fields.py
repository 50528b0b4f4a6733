"""Cast and validation expressions for a single schema field.

Input columns may be strings or already typed, so the functions take the source type. They return
SQL strings: a table has dozens of checks, and parsing one string in Spark is far cheaper than
making hundreds of ``Column`` calls. Only field specs are interpolated into the SQL, never data.
"""

from qxbook.schemas import FieldSpec

VALIDATION_RULES = REQUIRED, DOMAIN, REPRESENTABLE, RANGE = (
    "required",
    "domain",
    "representable",
    "range",
)

# Accepted string formats. Spark's casts alone would also accept " 7", "1e5", "NaN" and "2025".
TYPE_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "double": "-?[0-9]{1,9}(?:[.][0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
MONEY_PATTERN = "-?[0-9]{{1,{digits}}}(?:[.][0-9]{{1,2}})?"


def cast_field_sql(
    field: FieldSpec, source_type: str, target_type: str | None = None
) -> str:
    """The value in its stored type, or null if it does not convert.

    Empty text stands for "not supplied" in a field that has a default.
    """
    name = field.name
    target_type = target_type or field.dtype
    if field.default is not None:
        return f"IF({name} = '', '{field.default}', {name})"
    if source_type == target_type:
        return name
    if target_type == "boolean":
        as_string = f"CAST({name} AS STRING)"
        return (
            f"CASE WHEN {as_string} IN ('0', 'false') THEN false "
            f"WHEN {as_string} IN ('1', 'true') THEN true END"
        )
    cast = f"try_cast({name} AS {target_type})"
    if source_type == "string" and (pattern := _get_type_pattern(field)):
        return rf"IF({name} RLIKE r'\A{pattern}\z', {cast}, NULL)"
    if target_type == "int":
        return f"IF({cast} = {name}, {cast}, NULL)"
    return cast


def rule_violation_conditions(field: FieldSpec, source_type: str) -> dict[str, str]:
    """Map each applicable rule to its SQL violation condition, in ``VALIDATION_RULES`` order."""
    name = field.name
    value = cast_field_sql(field, source_type)
    checks: dict[str, list[str]] = {rule: [] for rule in VALIDATION_RULES}
    if field.required:
        checks[REQUIRED].append(f"{name} IS NULL")
    if field.allowed:
        checks[DOMAIN].append(f"{value} NOT IN ({', '.join(map(repr, field.allowed))})")
    if source_type != field.dtype:
        rule = DOMAIN if field.dtype == "boolean" else REPRESENTABLE
        checks[rule].append(f"{name} IS NOT NULL AND {value} IS NULL")
    if field.max_length or (field.money_digits and source_type != "string"):
        checks[REPRESENTABLE].append(overflow_condition(field))
    cast = f"try_cast({name} AS {field.dtype})"
    bounds = {
        "<": field.at_least,
        ">": field.at_most,
        "<=": field.above,
        ">=": field.below,
    }
    if out_of_range := [
        f"{cast} {op} {limit}" for op, limit in bounds.items() if limit is not None
    ]:
        # Evaluate the plain cast first, so that valid rows short-circuit a second regex match.
        checks[RANGE].append(f"({' OR '.join(out_of_range)}) AND {value} IS NOT NULL")
    if source_type in ("float", "double"):
        # Spark orders NaN above infinity, so this catches both.
        checks[RANGE].append(f"abs({name}) >= double('inf')")
    return {
        rule: " OR ".join(conditions)
        for rule, conditions in checks.items()
        if conditions
    }


def overflow_condition(field: FieldSpec) -> str:
    """Return SQL that flags a string or cent-rounded amount that does not fit the strict schema."""
    if field.max_length:
        return f"length({field.name}) > {field.max_length}"
    # With half-up rounding, these thresholds are the smallest amounts that reach a cent or overflow.
    magnitude = f"abs({field.name})"
    overflow_threshold = f"{'9' * field.money_digits}.995D"
    return f"({magnitude} > 0 AND {magnitude} < 0.005D OR {magnitude} >= {overflow_threshold})"


def _get_type_pattern(field: FieldSpec) -> str | None:
    if field.money_digits:
        return MONEY_PATTERN.format(digits=field.money_digits)
    return TYPE_PATTERNS.get(field.dtype)
