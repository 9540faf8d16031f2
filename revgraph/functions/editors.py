"""Editor identity rules: classify each revision's editor and derive an id.

Two schemes exist.  The *resolved* scheme gives editors that cannot be told
apart (hidden, the conversion script, masked addresses) a repeatable surrogate
id of fixed width per revision.  The *pooled* scheme is the older one: hidden
editors share one name and anonymous ids are the padded name parts followed by
ten zeros.  Their ids are not comparable with each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name the wiki software used for edits imported by its conversion script.
CONVERSION_SCRIPT = "Conversion script"
# Four dot-separated groups of 1-3 (Unicode) digits at the start of the name.
IPV4_PREFIX = r"(?U)^(\d{1,3}\.){3}\d{1,3}"
# The same where a group may instead be 1-3 of 'x' or 'X'.
MASKED_IP_PREFIX = r"(?U)^((\d{1,3}|[Xx]{1,3})\.){3}(\d{1,3}|[Xx]{1,3})"
# Surrogate id width per editor kind.
SURROGATE_WIDTH = {"hidden": 15, "conversion": 14, "masked_ip": 13}
POOLED_HIDDEN_NAME = "userhidden"
POOLED_ANON_SUFFIX = "0000000000"

EDITOR_KINDS = ("registered", "ipv4", "masked_ip", "other_anon", "conversion", "hidden")
SURROGATE_KINDS = ("hidden", "conversion", "masked_ip")


def editor_kind(is_hidden: Column, is_anon: Column, name: Column) -> Column:
    """First matching rule: hidden, conversion, ipv4, masked_ip, other_anon, registered."""
    return (F.when(is_hidden, "hidden")
            .when(is_anon & (name == CONVERSION_SCRIPT), "conversion")
            .when(is_anon & name.rlike(IPV4_PREFIX), "ipv4")
            .when(is_anon & name.rlike(MASKED_IP_PREFIX), "masked_ip")
            .when(is_anon, "other_anon")
            .otherwise("registered"))


def padded_parts(name: Column) -> Column:
    """Split on '.', left-pad each part shorter than 3 with '0', and join.

    ``lpad`` would truncate longer parts, so the padding is built explicitly:
    '192.0.2.1' gives '192000002001' and '999.2.3.4abc' gives '9990020034abc'.
    """
    parts = F.split(name, r"\.")
    padded = F.transform(
        parts, lambda p: F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), 3 - F.length(p))), p))
    return F.array_join(padded, "")


def surrogate_id(salt: str, kind: str, rev_id: Column) -> Column:
    """Repeatable per-revision surrogate of the kind's width.

    The first 15 hex digits of md5(salt:kind:rev_id) read as an integer,
    modulo 10^width, zero-padded to the width.
    """
    width = SURROGATE_WIDTH[kind]
    digest = F.md5(F.concat(F.lit(f"{salt}:{kind}:"), rev_id.cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.lpad(F.pmod(value, F.lit(10 ** width)).cast("string"), width, "0")


def resolved_identity(kind: Column, name: Column, raw_user_id: Column, rev_id: Column,
                      salt: str = "") -> tuple[Column, Column]:
    """(user_id, user_name) of the resolved scheme for an already classified row."""
    surrogate = (F.when(kind == "hidden", surrogate_id(salt, "hidden", rev_id))
                 .when(kind == "conversion", surrogate_id(salt, "conversion", rev_id))
                 .when(kind == "masked_ip", surrogate_id(salt, "masked_ip", rev_id)))
    user_id = (F.when(kind.isin(*SURROGATE_KINDS), surrogate)
               .when(kind == "ipv4", padded_parts(name))
               .when(kind == "other_anon", F.lit("0"))
               .otherwise(raw_user_id.cast("string")))
    user_name = F.when(kind.isin(*SURROGATE_KINDS), surrogate).otherwise(name)
    return user_id, user_name


def pooled_identity(is_hidden: Column, name: Column, raw_user_id: Column) -> tuple[Column, Column]:
    """(user_id, user_name) of the pooled scheme."""
    user_id = (F.when(is_hidden, F.lit(""))
               .when(raw_user_id == 0, F.concat(padded_parts(name), F.lit(POOLED_ANON_SUFFIX)))
               .otherwise(raw_user_id.cast("string")))
    user_name = F.when(is_hidden, F.lit(POOLED_HIDDEN_NAME)).otherwise(name)
    return user_id, user_name


def editor_key(kind: Column, user_id: Column, user_name: Column) -> Column:
    """Text that identifies one editor: the id, or the name for other_anon editors.

    All other_anon editors share id 0, so their names tell them apart.
    """
    return F.when(kind == "other_anon", user_name).otherwise(user_id)
