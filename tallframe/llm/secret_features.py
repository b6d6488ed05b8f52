"""SQL feature expressions that distinguish credentials from checksums, names and placeholders."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words common in code and placeholders. Identifiers are built from them; random strings are not.
DICTIONARY = tuple("""
    abstract access account action add address admin and api app application array auth base
    buffer build builder cache change check class client close code com config connection content
    context controller count create current data database default delete demo dev docs dummy
    element enable env environ error event example exception factory fake field file find for
    format from function get handler hash header here home host http image index info init input
    insert instance interface item java json key length lib line list load local log main manager
    map max message method min model module name new node none not null number object open option
    org output page param parse password path placeholder private process project property
    provider public query read redacted replace request required resource response result sample
    secret server service session set settings share size source src start state static status
    stream string system table test text the this time token true type update url user util value
    version view with write your
    """.split())

# Keywords preceding a value that indicate either a credential or a non-sensitive value.
_SECRET_WORDS = "secret|token|passw(or)?d|pwd|pass|credentials?|bearer|basic|auth|key"
_HARMLESS_WORDS = (
    r"sha-?\d*|md5|checksum|digest|hash|commit|revision|etag|integrity|uuid|guid|id|version|"
    "name|path|file|url|class|public.?key|ssh-rsa|base64|order|card"
)
_PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|replace|change.?me|your|redacted|xxxx"
)
# Prefixes of well-known service credentials and private-key blocks.
_ISSUER_PREFIXES = (
    r"^(A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|hf_|eyJ|"
    "-----BEGIN)"
)
# Character transition patterns. Each match count is normalized by the length of the value.
_TRANSITIONS = (
    r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    r"[a-z](?=[A-Z])",
    r"[A-Z](?=[A-Z])",
    r"[a-z](?=[a-z])",
    r"\d(?=\d)",
    r"[A-Za-z\d](?=[_./-])",
    r"[^\w./+=-]",
    r"(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    r"(.)(?=\1)",
)
# Path patterns for configuration files, examples and tests, and generated files.
_PATH_KINDS = (
    r"\.env|conf|secret|credential|settings|\.(ya?ml|ini|pem|properties|tf)$",
    r"test|example|sample|fixture|mock|docs?/|readme|\.md$",
    r"lock|\.sum$|\.min\.|\.map$|\.svg$|vendor/",
)


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a feature array of doubles from a candidate, its surrounding text and its file path."""
    length = F.greatest(F.length(value), F.lit(1))
    before, after, path = (
        F.lower(F.coalesce(col, F.lit(""))) for col in (before, after, path)
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    unmatched_length = F.length(
        F.regexp_replace(F.lower(value), dictionary_pattern, "")
    )
    value_features = [
        length,
        *(
            F.regexp_count(value, F.lit(transition)) / length
            for transition in _TRANSITIONS
        ),
        1 - unmatched_length / length,
        value.rlike(r"^\p{XDigit}+$"),
        value.rlike(_ISSUER_PREFIXES),
        F.lower(value).rlike(_PLACEHOLDER_WORDS),
    ]
    context_features = [
        before.rlike(rf"({_SECRET_WORDS})( is)?\W*$"),
        before.rlike(_SECRET_WORDS),
        before.rlike(rf"(?<![a-z])({_HARMLESS_WORDS})\W*$"),
        before.rlike(r"""[=:]\s*["']?$"""),
        before.rlike(r"""["']$"""),
        before.rlike(r"://[^/\s]*:$") & after.startswith("@"),
        F.concat_ws(" ", before, after).rlike(rf"({_PLACEHOLDER_WORDS})(?!\.[a-z])"),
    ]
    path_features = [path.rlike(pattern) for pattern in _PATH_KINDS]
    return F.array(
        *(
            feature.cast("double")
            for feature in value_features + context_features + path_features
        )
    )
