"""Labelled findings for bootstrapping a secret scanner until a team has triaged its own.

All values are synthetic, randomly generated to resemble credentials or common false positives.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import constant_array
from tallframe.llm.secret_features import DICTIONARY

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_BASE64 = _ALPHANUMERIC + "+/"
# Prefix, alphabet and length of well-known credential formats.
_ISSUER_TOKEN_FORMATS = [
    ("AKIA", ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + digits * 4 + "-" * 5, 50),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("hf_", ascii_letters, 34),
    ("eyJ", _ALPHANUMERIC + "._-", 150),
    ("-----BEGIN PRIVATE KEY-----\n", _BASE64 + "\n", 400),
]
_SECRET_NAMES = (
    "token api_key secret client_secret access_token auth apiKey secret_key".split()
)
_PASSWORD_NAMES = "password passwd pwd db_password pass secret".split()
_HARMLESS_NAMES = (
    "sha1 sha256 md5 checksum commit etag id request_id digest public_key".split()
)
_ASSIGNMENTS = ['{} = "|"', "{}='|'", "{}=|", "{}: |", '"{}": "|",', "?{}=|&", "{} |"]
_PATHS = {
    "settings": [
        ".env",
        "config/production.yaml",
        "deploy/secrets.tf",
        "app/settings.py",
    ],
    "examples": [
        "tests/test_login.py",
        "docs/setup.md",
        "README.md",
        "examples/client.js",
    ],
    "generated": ["package-lock.json", "go.sum", "static/app.min.js"],
    "other": [None, None, None, None, "src/main.py", "notes.txt"],
}


def generate_starter_findings(
    spark: SparkSession, per_kind: int = 150, seed: int = 0
) -> DataFrame:
    """Generate synthetic credentials and common false positives as ``FINDING_SCHEMA`` rows."""
    generator = _FindingGenerator(seed)
    findings = [
        generator.finding(*spec) for _ in range(per_kind) for spec in generator.kinds()
    ]
    return spark.range(1).select(
        F.inline(constant_array(findings, f"struct<{FINDING_SCHEMA}>"))
    )


class _FindingGenerator(Random):
    def kinds(self) -> list[tuple[bool, str, str, str]]:
        """Return one (label, value, context template, path category) tuple per kind of finding.

        In the template, ``|`` marks the position of the value.
        """
        prefix, alphabet, length = self.choice(_ISSUER_TOKEN_FORMATS)
        placeholder = self.choice(
            ["your_{}_here", "example-{}", "CHANGE_ME_{}", "dummy{}123"]
        )
        masked = self.choice([prefix, ""]) + self.choice("xX0*") * min(length, 40)
        example_token = prefix + self.drawn(alphabet, 9) + "EXAMPLE"
        random_uuid = str(uuid.UUID(int=self.getrandbits(128)))
        numeric_id = self.drawn(digits, self.randint(8, 20))
        keywords = _SECRET_NAMES + _PASSWORD_NAMES
        return [
            (True, prefix + self.drawn(alphabet, length), "|", "other"),
            (
                True,
                prefix + self.drawn(alphabet, length),
                self.assigned(DICTIONARY),
                "settings",
            ),
            (True, self.random_token(), self.assigned(_SECRET_NAMES), "settings"),
            (True, self.random_token(), self.assigned(keywords), "examples"),
            (
                True,
                self.random_token(),
                self.choice(["Bearer |", "the key is |"]),
                "other",
            ),
            (True, self.password(), self.assigned(_PASSWORD_NAMES), "settings"),
            (
                True,
                self.password(),
                "postgres://admin:|@db.example.com/app",
                "settings",
            ),
            (False, self.random_token(), self.assigned(_HARMLESS_NAMES), "generated"),
            (
                False,
                self.random_token(),
                self.choice(["|", "base64,|", "/blob/|/"]),
                "generated",
            ),
            (False, random_uuid, self.anywhere(_HARMLESS_NAMES), "other"),
            (False, numeric_id, self.anywhere(_HARMLESS_NAMES), "other"),
            (False, self.name(), self.anywhere(DICTIONARY), "other"),
            (False, self.name(), self.assigned(keywords), "other"),
            (False, self.long_word(), self.anywhere(DICTIONARY), "other"),
            (
                False,
                self.password(),
                self.assigned(_HARMLESS_NAMES + ["user", "host"]),
                "settings",
            ),
            (
                False,
                placeholder.format(self.choice(keywords)),
                self.assigned(keywords),
                "examples",
            ),
            (False, masked, self.anywhere(keywords), "examples"),
            (False, example_token, self.anywhere(keywords), "examples"),
        ]

    def finding(
        self, is_secret: bool, value: str, template: str, path_category: str
    ) -> dict:
        before, after = template.split("|")
        filler_text = [" ".join(self.word() for _ in range(3)) for _ in range(2)]
        return {
            "value": value,
            "before": filler_text[0] + self.choice(" \n") + before,
            "after": after + self.choice(" \n") + filler_text[1],
            "path": self.choice(_PATHS[path_category] + _PATHS["other"]),
            "is_secret": is_secret,
        }

    def drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def random_token(self) -> str:
        alphabet = self.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
        return self.drawn(alphabet, self.choice([16, 20, 24, 32, 40, 44, 64, 88]))

    def password(self) -> str:
        memorable = (
            self.word().title()
            + self.word()
            + self.drawn(digits, 3)
            + self.choice("!#7")
        )
        return self.choice(
            [memorable, self.drawn(_ALPHANUMERIC + "!#%*", self.randint(8, 20))]
        )

    def word(self) -> str:
        onsets = self.choices(
            [*"bdghlmnrst", "ch", "nd", "st", "th"], k=self.randint(1, 4)
        )
        return "".join(onset + self.choice("aeiou") for onset in onsets)

    def long_word(self) -> str:
        return self.choice([str.lower, str.upper])(
            self.word() + self.word() + self.word()
        )

    def name(self) -> str:
        convert_case = self.choice([str.lower, str.lower, str.title, str.upper])
        words = self.choices(DICTIONARY, k=self.randint(2, 5))
        words += self.choice([[], [], ["v2"], ["64"]])
        return self.choice(["", "_", "-", ".", "/"]).join(map(convert_case, words))

    def assigned(self, names: Sequence[str]) -> str:
        name = self.choice(names)
        return self.choice(_ASSIGNMENTS).format(self.choice([name, name, name.upper()]))

    def anywhere(self, names: Sequence[str]) -> str:
        return self.choice(["|", self.assigned(names)])
