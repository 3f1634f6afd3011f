"""Surrogate keys, normalization and blocking keys for team names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose stroke is not a combining mark, and their ASCII replacements.
_STROKED_LETTERS = "đħıłøŧ"
_PLAIN_LETTERS = "dhilot"


def team_key(name: Column, wide: bool = False) -> Column:
    """Return a team's surrogate key: the absolute 32-bit Murmur3 hash of its exact name.

    The key is deterministic and needs no lookup. Hash collisions are possible and are reported
    by `audits.find_team_key_collisions`. With `wide`, the key is the name's XXH64 hash, which
    makes collisions extremely unlikely.
    """
    return F.xxhash64(name) if wide else F.abs(F.hash(name).cast("bigint"))


def folded_name(name: Column) -> Column:
    """Normalize a name: apply NFKD, strip accents, case-fold and collapse whitespace.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct names.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return " ".join(unaccented.casefold().split())

    @F.arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize(text) for text in names.to_pylist()], pa.string()
        )

    return normalize_names(name)


def name_skeleton(folded: Column) -> Column:
    """Replace stroked letters and collapse repeated letters in a normalized name.

    Digits and Roman numerals are preserved, since they distinguish reserve teams from first teams.
    """
    plain = F.translate(folded, _STROKED_LETTERS, _PLAIN_LETTERS)
    return F.regexp_replace(plain, r"(?<!\p{L})([ivx]++)(?!\p{L})|(\p{L})\2++", "$1$2")


def extract_numerals(folded: Column) -> Column:
    """Extract a normalized name's Arabic and Roman numerals, on which fuzzy matches must agree."""
    return F.regexp_extract_all(folded, F.lit(r"\d+|(?<!\p{L})[ivx]+(?!\p{L})"), 0)


def one_edit_blocking_keys(name: Column) -> Column:
    """Generate blocking keys such that names one edit apart share at least one key.

    At each position, insert a placeholder, mask the character, or sort it with its neighbour.
    This covers insertions, deletions, substitutions and adjacent transpositions.
    """

    def keys_at(pos: Column) -> Column:
        def splice(delete_count: int, *inserted: Column) -> Column:
            suffix = F.substr(name, pos + delete_count + 1)
            return F.concat(F.left(name, pos), F.lit("\0"), *inserted, suffix)

        pair = [F.substr(name, pos + offset, F.lit(1)) for offset in (1, 2)]
        transposition_key = splice(2, F.lit("\0"), F.least(*pair), F.greatest(*pair))
        return F.array(splice(0), splice(1), transposition_key)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(name)), keys_at))
