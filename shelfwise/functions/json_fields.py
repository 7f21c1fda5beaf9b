"""Native Column expressions that pull the snapshot fields out of a parsed JSON record.

Every builder takes ``v``, the record as a VARIANT, and where document key order matters also
``doc``, the result of :func:`doc_order` (``from_json`` keeps object keys in the order they were
written, which VARIANT does not). JSON types are tested with ``schema_of_variant`` on leaf values,
because casting to string would turn the number 5 into the text "5".

A key that is missing gives SQL NULL from ``try_variant_get``, while a JSON ``null`` gives a
VARIANT null whose schema is ``VOID``; the year rule uses that difference to tell "present as
null" from "absent". An ``attributes`` value that is not an object simply has no paths under it,
so it counts as absent everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key names the source feed uses for each field, in priority order.
ID_KEYS = ("id", "mangaId", "manga_id", "uuid")
TITLE_LOCALES = ("en", "ru", "ja")
TAG_NAME_LOCALES = ("en", "ru")
LAST_CHAPTER_PATHS = ("lastChapter", "attributes.lastChapter", "last_chapter", "attributes.last_chapter")
YEAR_KEYS = ("year", "publishYear")
TAG_SEPARATOR = ", "
YEAR_MIN, YEAR_MAX = -9999, 9999

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Only the parts of a record whose key order matters are read as maps and arrays of raw text.
DOC_SCHEMA = (
    "struct<title: map<string,string>, tags: array<string>,"
    " attributes: struct<title: map<string,string>, tags: array<string>>>"
)
TAG_DOC_SCHEMA = "struct<attributes: struct<name: map<string,string>>>"


def doc_order(record: Column) -> Column:
    """Title maps and tag arrays of a record's text with keys in written order."""
    return F.from_json(record, DOC_SCHEMA)


def get(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def jtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return jtype(x) == "STRING"


def is_integer(x: Column) -> Column:
    return jtype(x).isin(*_INT_TYPES)


def is_boolean(x: Column) -> Column:
    return jtype(x) == "BOOLEAN"


def as_string(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def string_value(x: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(is_string(x), as_string(x))


def nonempty_string(x: Column) -> Column:
    s = string_value(x)
    return F.when(s != "", s)


def _path(p: str) -> str:
    return "$." + p


class Leaves:
    """Access to the record's values at fixed key paths.

    By default each access builds ``try_variant_get`` on ``v``. :func:`leaf_columns` instead
    materializes every fixed-path value and its JSON type as columns of an earlier projection,
    so the rules below refer to them rather than repeating the lookups in every branch.
    """

    def __init__(self, v: Column | None = None, materialized: bool = False):
        self.v = v
        self.materialized = materialized

    def val(self, path: str) -> Column:
        return F.col(leaf_name(path)) if self.materialized else get(self.v, _path(path))

    def typ(self, path: str) -> Column:
        return F.col(type_name(path)) if self.materialized else jtype(self.val(path))


def leaf_name(path: str) -> str:
    return "_j_" + path.replace(".", "__")


def type_name(path: str) -> str:
    return "_t_" + path.replace(".", "__")


LEAF_PATHS = (
    *ID_KEYS, "title", "status", "attributes.status", *LAST_CHAPTER_PATHS,
    *YEAR_KEYS, *("attributes." + k for k in YEAR_KEYS), "tags", "attributes.tags",
    "updatedAt", "attributes.updatedAt",
)


def leaf_columns(v: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """Two projections: the VARIANT at every fixed path, then the JSON type of each."""
    vals = {leaf_name(p): get(v, _path(p)) for p in LEAF_PATHS}
    types = {type_name(p): jtype(F.col(leaf_name(p))) for p in LEAF_PATHS}
    return vals, types


def _typed_text(x: Column, t: Column) -> Column:
    """String as is, integer within 64 bits in decimal, booleans as True/False; else null."""
    return (
        F.when(t == "STRING", as_string(x))
        .when(t.isin(*_INT_TYPES), F.try_variant_get(x, "$", "bigint").cast("string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), "True").otherwise("False"))
    )


def record_id_key(r: Leaves) -> Column:
    """Id from the first top-level id key holding a string or an integer; null if none."""
    return F.coalesce(*[_typed_text(r.val(k), r.typ(k)) for k in ID_KEYS])


def _map_title(vmap: Column, doc_keys: Column) -> Column:
    """A language map's title: first non-empty preferred locale, else first string in order."""
    preferred = [nonempty_string(F.try_element_at(vmap, F.lit(loc))) for loc in TITLE_LOCALES]
    ordered = F.transform(F.array_distinct(doc_keys), lambda k: vmap[k])
    first_string = F.try_element_at(F.filter(ordered, lambda x: is_string(x)), F.lit(1))
    return F.when(vmap.isNotNull(), F.coalesce(*preferred, as_string(first_string)))


def title_maps(v: Column) -> dict[str, Column]:
    return {"_title_map": F.try_variant_get(v, "$.title", "map<string,variant>"),
            "_attr_title_map": F.try_variant_get(v, "$.attributes.title", "map<string,variant>")}


def title(r: Leaves, doc: Column, top_map: Column, attr_map: Column) -> Column:
    return F.coalesce(
        F.when(r.typ("title") == "STRING", as_string(r.val("title"))),
        _map_title(top_map, F.map_keys(doc["title"])),
        _map_title(attr_map, F.map_keys(doc["attributes"]["title"])),
    )


def _str_at(r: Leaves, path: str) -> Column:
    return F.when(r.typ(path) == "STRING", as_string(r.val(path)))


def status(r: Leaves) -> Column:
    return F.coalesce(_str_at(r, "status"), _str_at(r, "attributes.status"))


def last_chapter(r: Leaves) -> Column:
    return F.coalesce(*[_typed_text(r.val(p), r.typ(p)) for p in LAST_CHAPTER_PATHS])


def _int_from_text(s: Column) -> Column:
    digits = F.regexp_extract(s, r"(?U)^\s*([+-]?[0-9]+)\s*$", 1)
    trimmed = F.regexp_replace(digits, r"^\+", "")
    return F.when(digits != "", trimmed.try_cast("bigint"))


def _year_candidate(r: Leaves, key: str) -> tuple[Column, Column]:
    top_present = r.val(key).isNotNull()
    chosen = F.when(top_present, r.val(key)).otherwise(r.val("attributes." + key))
    t = F.when(top_present, r.typ(key)).otherwise(r.typ("attributes." + key))
    value = (
        F.when(t.isin(*_INT_TYPES), F.try_variant_get(chosen, "$", "bigint"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(chosen, "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .when(t == "STRING", _int_from_text(as_string(chosen)))
    )
    decides = t.isin(*_INT_TYPES, "BOOLEAN", "STRING")
    return F.coalesce(decides, F.lit(False)), value


def year_source(r: Leaves) -> Column:
    """The key path that decides the year (before parsing), or null when none does."""
    expr = None
    for key in YEAR_KEYS:
        decides, _ = _year_candidate(r, key)
        path = F.when(r.val(key).isNotNull(), F.lit(key)).otherwise(F.lit("attributes." + key))
        expr = F.when(decides, path) if expr is None else expr.when(decides, path)
    return expr


def year(r: Leaves) -> Column:
    """Year with key shadowing: a string that does not parse ends the search with null."""
    expr = None
    for key in YEAR_KEYS:
        decides, value = _year_candidate(r, key)
        expr = F.when(decides, value) if expr is None else expr.when(decides, value)
    raw = expr
    return F.when(raw.between(YEAR_MIN, YEAR_MAX), raw.cast("int"))


def year_source_present(r: Leaves) -> Column:
    """True when year or publishYear holds a non-null value at top level or under attributes."""
    checks = []
    for key in YEAR_KEYS:
        for p in (key, "attributes." + key):
            checks.append(r.val(p).isNotNull() & (r.typ(p) != "VOID"))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def is_falsy(x: Column, t: Column) -> Column:
    """Python truthiness of a JSON value: missing, null, '', 0, false, [] and {} are false."""
    return (
        x.isNull()
        | (t == "VOID")
        | ((t == "STRING") & (as_string(x) == ""))
        | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(x, "$", "boolean"), F.lit(True)))
        | (t.startswith("ARRAY") & (F.size(F.try_variant_get(x, "$", "array<variant>")) == 0))
        | (t.startswith("OBJECT") & (F.size(F.try_variant_get(x, "$", "map<string,variant>")) == 0))
        | ((t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"))
           & (F.try_variant_get(x, "$", "double") == 0))
    )


def _tag_name(e: Column, text: Column) -> Column:
    obj = jtype(e).startswith("OBJECT")
    name = get(e, "$.name")
    preferred = [nonempty_string(get(e, "$.attributes.name." + loc)) for loc in TAG_NAME_LOCALES]
    # The whole language map is read only for tags without a preferred name.
    names = F.try_variant_get(e, "$.attributes.name", "map<string,variant>")
    doc_keys = F.map_keys(F.from_json(text, TAG_DOC_SCHEMA)["attributes"]["name"])
    first = string_value(F.try_element_at(names, F.try_element_at(doc_keys, F.lit(1))))
    return F.when(obj, F.when(is_string(name), as_string(name)).otherwise(F.coalesce(*preferred, first)))


def tag_list(r: Leaves, doc: Column) -> Column:
    """Tag names in written order, repeats kept, empty names dropped; null if not an array."""
    top = r.val("tags")
    use_attr = is_falsy(top, r.typ("tags"))
    chosen = F.when(use_attr, r.val("attributes.tags")).otherwise(top)
    texts = F.when(use_attr, doc["attributes"]["tags"]).otherwise(doc["tags"])
    elements = F.try_variant_get(chosen, "$", "array<variant>")
    # As an argument ``texts`` is chosen once; inside the lambda it would be for every tag.
    names = F.zip_with(elements, F.coalesce(texts, F.array().cast("array<string>")), _tag_name)
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def updated_at_text(r: Leaves) -> Column:
    """The update time string: top-level updatedAt if a string, else attributes.updatedAt."""
    return F.coalesce(_str_at(r, "updatedAt"), _str_at(r, "attributes.updatedAt"))


_TS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_utc_timestamp(s: Column) -> Column:
    """ISO-like text to a UTC wall time: date, optional time, optional Z or +HH:MM offset.

    One match checks the form, which puts every part at a fixed place from the start or the end.
    """
    sign = F.substring(s, -6, 1)
    shifted = sign.isin("+", "-") & (F.substring(s, -3, 1) == ":")
    off_h, off_m = F.substring(s, -5, 2).try_cast("int"), F.substring(s, -2, 2).try_cast("int")
    has_time = F.substring(s, 11, 1).isin("T", " ")
    seconds = F.when(F.substring(s, 17, 1) == ":", F.regexp_extract(F.substring(s, 18, 9), r"^[0-9.]+", 0)).otherwise("00")
    local = F.concat(F.substring(s, 1, 10), F.lit(" "), F.when(has_time, F.concat(F.substring(s, 12, 5), F.lit(":"), seconds)).otherwise("00:00:00"))
    offset_s = F.when(~shifted, 0).when((off_h < 24) & (off_m < 60), F.when(sign == "-", -1).otherwise(1) * (off_h * 3600 + off_m * 60))
    return F.when(s.rlike(_TS), F.timestamp_add("SECOND", -offset_s, local.try_cast("timestamp_ntz")))


def updated_at(r: Leaves) -> Column:
    return parse_utc_timestamp(updated_at_text(r))
