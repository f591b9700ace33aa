"""Decoding and encoding of the nested map and bag text of page views.

Map text holds entries separated by U+0003; each entry is a key and a value
separated by U+0004. Bag text holds maps separated by U+0002. The rules:

* Trailing separators are ignored at every level, so ``""``, a lone U+0003
  and a lone U+0002 are all empty.
* When a key repeats, the later entry wins.
* Text after a second U+0004 in an entry is ignored (``a``, U+0004, U+0004,
  ``2`` gives key ``a`` with value ``""``).
* An entry with no U+0004, or with nothing but separators after its key
  (``a`` followed by U+0004), is malformed, and so is an empty entry or an
  empty map that comes before a later one.

Everything here is a built-in expression (``split``, ``regexp_extract_all``,
``transform``, ``map_from_arrays``), evaluated inside the executors with no
Python round trip. Decoding reads keys and values with two regular
expressions per map and only falls back to a per-key pass when a key
repeats; validity is checked by its own expression, so strict decoding
raises on malformed text and loaders can quarantine it first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstream.functions.text import ColumnOrName, blank
from clickstream.schemas import BAG_SEP, KV_SEP, MAP_SEP


# A malformed entry of map text whose trailing U+0003 were removed: an
# entry (bounded by U+0003 or the ends) made only of key characters and
# trailing U+0004, so it has no value part.
_MALFORMED_ENTRY = "(?:^|(?<=\x03))[^\x03\x04]*\x04*(?=\x03|$)"


def _strip_trailing(text: Column, sep: str) -> Column:
    return F.rtrim(text, F.lit(sep))


def _split_parts(text: Column, sep: str) -> Column:
    """Split on ``sep`` after dropping trailing separators; ``""`` has no parts."""
    trimmed = _strip_trailing(text, sep)
    empty = F.array().cast("array<string>")
    return F.when(trimmed == F.lit(""), empty).otherwise(F.split(trimmed, sep, -1))


# In well-formed map text every entry starts at the beginning or after a
# U+0003 and holds a key, a U+0004 and a value (text after a second U+0004
# is not part of the value); these patterns pick out the keys and values.
_ENTRY_KEY = "(?:^|\x03)([^\x03\x04]*)\x04"
_ENTRY_VALUE = "(?:^|\x03)[^\x03\x04]*\x04([^\x03\x04]*)"


def _keys_and_values(text: Column) -> Column:
    return F.struct(F.regexp_extract_all(text, F.lit(_ENTRY_KEY), 1).alias("k"),
                    F.regexp_extract_all(text, F.lit(_ENTRY_VALUE), 1).alias("v"))


def _map_from_keys_and_values(kv: Column) -> Column:
    """A map from parallel key and value arrays; for a repeated key the later value wins."""
    keys, values = kv["k"], kv["v"]
    rkeys, rvalues = F.reverse(keys), F.reverse(values)
    unique = F.array_distinct(rkeys)
    last_wins = F.map_from_arrays(
        unique, F.transform(unique, lambda k: F.element_at(rvalues, F.array_position(rkeys, k).cast("int"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys),
                  F.map_from_arrays(keys, values)).otherwise(last_wins)


def _decode_map_text(text: Column) -> Column:
    """Map text, assumed well formed, to a map; malformed text is checked separately.

    The extracted keys and values are bound once, as the element of a
    one-element array, so the regular expressions run once per map.
    """
    return F.get(F.transform(F.array(_keys_and_values(text)), _map_from_keys_and_values), 0)


def _map_text_is_malformed(text: Column) -> Column:
    trimmed = _strip_trailing(text, MAP_SEP)
    return (trimmed != F.lit("")) & trimmed.rlike(_MALFORMED_ENTRY)


def map_is_malformed(c: ColumnOrName) -> Column:
    """True when the map text in ``c`` breaks the entry rules; blank is a valid empty map."""
    return _map_text_is_malformed(blank(c))


def bag_is_malformed(c: ColumnOrName) -> Column:
    """True when some map of the bag text in ``c`` is malformed or is an empty map before a later one."""
    maps = _split_parts(blank(c), BAG_SEP)
    return F.exists(maps, lambda m: (m == F.lit("")) | _map_text_is_malformed(m))


def decode_map(c: ColumnOrName, strict: bool = True) -> Column:
    """Map text to ``map<string,string>``.

    With ``strict`` (the default) malformed text raises an error naming the
    text, so a report that depends on the map never consumes garbage. Column
    pruning removes the decode, and so the check, from reports that do not
    use the map.
    """
    text = blank(c)
    decoded = _decode_map_text(text)
    if not strict:
        return decoded
    return F.when(
        _map_text_is_malformed(text),
        F.raise_error(F.concat(F.lit("malformed map text: "), text)),
    ).otherwise(decoded)


def decode_bag(c: ColumnOrName, strict: bool = True) -> Column:
    """Bag text to ``array<map<string,string>>``, keeping the maps in text order."""
    text = blank(c)
    parts = F.transform(_split_parts(text, BAG_SEP), _keys_and_values)
    decoded = F.transform(parts, _map_from_keys_and_values)
    if not strict:
        return decoded
    return F.when(
        bag_is_malformed(text),
        F.raise_error(F.concat(F.lit("malformed bag text: "), text)),
    ).otherwise(decoded)


def bag_size(c: ColumnOrName) -> Column:
    """Number of maps in bag text, counted from the separators without decoding."""
    trimmed = _strip_trailing(blank(c), BAG_SEP)
    separators = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(BAG_SEP), F.lit("")))
    return F.when(trimmed == F.lit(""), F.lit(0)).otherwise(separators + F.lit(1))


def bag_maps(c: ColumnOrName) -> Column:
    """The map texts of bag text as an array, in text order, without decoding them."""
    return _split_parts(blank(c), BAG_SEP)


def map_text_lookup(c: ColumnOrName, key: str) -> Column:
    """Value of ``key`` in well-formed map text, or NULL when absent, without building the map.

    Matches every entry whose key is exactly ``key`` and keeps the last one,
    since a later repeated key wins; text after a second U+0004 is not part
    of the value.
    """
    if "\\E" in key:
        raise ValueError("key cannot be matched literally")
    pattern = "(?:^|\x03)\\Q" + key + "\\E\x04([^\x03\x04]*)"
    matches = F.regexp_extract_all(blank(c), F.lit(pattern), 1)
    return F.try_element_at(matches, F.lit(-1))


def _encode_map_value(m: Column) -> Column:
    def entry(e: Column) -> Column:
        value = F.coalesce(e["value"].cast("string"), F.lit(""))
        # A blank value is written with a second separator and a filler
        # character, since text after the second separator is ignored.
        value_text = F.when(value == F.lit(""), F.lit(KV_SEP + "-")).otherwise(value)
        return F.concat(e["key"].cast("string"), F.lit(KV_SEP), value_text)

    return F.array_join(F.transform(F.map_entries(m), entry), MAP_SEP)


def encode_map(c: ColumnOrName) -> Column:
    """A map column as map text that ``decode_map`` reads back to the same map."""
    m = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_encode_map_value(m), F.lit(""))


def encode_bag(c: ColumnOrName) -> Column:
    """An array of maps as bag text; an empty map is written as a lone U+0003."""
    b = F.col(c) if isinstance(c, str) else c
    maps = F.transform(
        b,
        lambda m: F.when(F.size(m) == 0, F.lit(MAP_SEP)).otherwise(_encode_map_value(m)),
    )
    return F.coalesce(F.array_join(maps, BAG_SEP), F.lit(""))
