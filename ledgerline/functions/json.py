"""Column expressions for reading JSON export documents.

Export lines are parsed into Spark's VARIANT type, which keeps every value
with its JSON type, so typed reads can tell an integer from a float, a
string or a boolean. All helpers here are built-in expressions that stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session setting: a repeated key in a document keeps its last value.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Session setting: the most bytes of code in a generated method. The JVM never compiles methods of more than 8000
# bytes, and typed reads of many fields give such methods; Spark then divides the work among small ones.
METHOD_SIZE_CONF, METHOD_SIZE = "spark.sql.codegen.hugeMethodLimit", "8000"

# A JSON string literal, written as an unrolled loop so the JVM regex engine
# does not recurse once per character on long strings.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Bare non-finite number tokens that Python's json module accepts.
# They count only where a value can stand: after a colon, comma or bracket, and before what ends a value.
_NON_FINITE = r"(?<=[:,\[]\s{0,99})(?:-?Infinity|NaN)(?=\s*[,}\]])"

# What a bare NaN is parsed as: the lowest finite double, so that it stays a number. Reads turn it into null.
_NAN = -1.7976931348623157e308

# Storage classes of item values, as the items table declares them.
TEXT, INTEGER, REAL = "TEXT", "INTEGER", "REAL"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# A string that reads as a finite decimal number: sign, digits, fraction,
# exponent, surrounding white space.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def has_braces(line: Column) -> Column:
    """True when the line holds both an opening and a closing brace."""
    return line.contains("{") & line.contains("}")


def json_slice(line: Column) -> Column:
    """Text from the first '{' to the last '}' of a line, inclusive.

    Empty when the last '}' comes before the first '{'. Most lines hold nothing
    else and are taken as they are, without a search from both ends.
    """
    start = F.instr(line, "{")
    stop = F.length(line) - F.instr(F.reverse(line), "}") + 1
    return (F.when(line.startswith("{") & line.endswith("}"), line)
            .otherwise(line.substr(start, F.greatest(stop - start + 1, F.lit(0)))))


def rewrite_non_finite(text: Column) -> Column:
    """Replace bare NaN / Infinity tokens outside strings by parseable JSON.

    Spark's JSON parser accepts only finite numbers. Infinity becomes 1e999,
    which parses to an infinite double; NaN becomes the lowest double, which
    `double_at` turns into null. String literals are matched first and copied back unchanged, so text inside strings is never touched.
    """
    tagged = F.regexp_replace(text, f"({_JSON_STRING})|({_NON_FINITE})", "$1\u0001$2\u0001")
    fixed = F.regexp_replace(tagged, "\u0001-Infinity\u0001", "-1e999")
    fixed = F.regexp_replace(fixed, "\u0001Infinity\u0001", "1e999")
    fixed = F.regexp_replace(fixed, "\u0001NaN\u0001", repr(_NAN).replace("e+", "e"))
    fixed = F.regexp_replace(fixed, "\u0001\u0001", "")
    needs = text.contains("NaN") | text.contains("Infinity")
    return F.when(needs, fixed).otherwise(text)


def parse_wrapped(text: Column) -> Column:
    """VARIANT of the array `[text, xxhash64(text)]`, or null.

    `text` must start with '{' and end with '}'. Spark's parser stops after
    the first complete value and ignores what follows, so the text is
    wrapped as the first element of a two-element array whose second element
    is the text's own hash; `text` is exactly one JSON object when element 1
    of the result equals that hash. Any trailing object or junk either breaks
    the array or shifts the hash out of place.
    """
    tag = F.xxhash64(text).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), rewrite_non_finite(text), F.lit(","), tag, F.lit("]")))


def parse_single_object(text: Column) -> Column:
    """VARIANT of `text` when it is exactly one JSON object, else null.

    Single-expression form of the check in parse_wrapped; table-sized jobs
    use the staged form in the sources module, which parses once.
    """
    wrapped = parse_wrapped(text)
    ok = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at `path` (BIGINT, STRING, OBJECT<...>, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def double_at(v: Column, path: str = "$") -> Column:
    """The number at `path` as a double; null for NaN."""
    return F.nullif(F.try_variant_get(v, path, "double"), F.lit(_NAN))


def is_integer(v: Column, path: str = "$") -> Column:
    return vtype(v, path).isin(*_INTEGER_TYPES)


def get_string(v: Column, path: str) -> Column:
    """The value at `path` when it is a JSON string, else null."""
    return F.when(vtype(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_integer(v: Column, path: str) -> Column:
    """The value at `path` when it is a JSON integer, else null."""
    return F.when(is_integer(v, path), F.try_variant_get(v, path, "bigint"))


def get_oid(v: Column, field: str) -> Column:
    """`<field>.$oid` when it is a string: the id of an export document."""
    return get_string(v, f"$.{field}['$oid']")


def get_date(v: Column, field: str) -> Column:
    """`<field>.$date` when it is an integer: epoch milliseconds."""
    return get_integer(v, f"$.{field}['$date']")


def is_missing(v: Column, path: str) -> Column:
    """True when the key is absent or holds JSON null."""
    t = vtype(v, path)
    return t.isNull() | (t == "VOID")


def get_flag(v: Column, path: str) -> Column:
    """0/1 flag: absent or null gives 0, booleans 1/0, integers themselves,
    anything else null."""
    t = vtype(v, path)
    return (F.when(t.isNull() | (t == "VOID"), F.lit(0).cast("bigint"))
            .when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean").cast("bigint"))
            .when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "bigint")))


def decimal_text_to_double(s: Column) -> Column:
    """A string reading as a finite decimal number, as a double; else null."""
    d = F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def get_number(v: Column, path: str) -> Column:
    """A JSON number as a double, or a string reading as a finite decimal
    number; anything else (NaN included) null."""
    t = vtype(v, path)
    numeric = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES)
    return (F.when(numeric, double_at(v, path))
            .when(t == "STRING", decimal_text_to_double(F.try_variant_get(v, path, "string"))))


def get_json_number(v: Column, path: str) -> Column:
    """The value at `path` when it is a JSON number (integer or not)."""
    t = vtype(v, path)
    numeric = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES)
    return F.when(numeric, double_at(v, path))


def get_amount(v: Column, path: str) -> Column:
    """Money as loaded: absent or null gives 0.0; otherwise `get_number`."""
    return F.when(is_missing(v, path), F.lit(0.0)).otherwise(get_number(v, path))


def value_class(type_name: Column) -> Column:
    """Storage class of a value from its variant type name.

    Strings, nulls, arrays and objects are TEXT; integers and booleans are
    INTEGER; numbers written with a fraction or exponent are REAL.
    """
    return (F.when(type_name.isin("BOOLEAN", *_INTEGER_TYPES), F.lit(INTEGER))
            .when(type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT"), F.lit(REAL))
            .otherwise(F.lit(TEXT)))


def value_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, booleans 1/0, numbers and
    nested values as compact JSON, null as null."""
    t = F.schema_of_variant(v)
    # Variants store 1.0 as a scale-0 decimal; give it back its fraction.
    whole_float = t.startswith("DECIMAL") & t.endswith(",0)")
    return (F.when(t == "VOID", F.lit(None).cast("string"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int").cast("string"))
            .when((t == "DOUBLE") & double_at(v).isNull(), F.lit("NaN"))
            .when(whole_float, F.concat(F.to_json(v), F.lit(".0")))
            .otherwise(F.to_json(v)))
