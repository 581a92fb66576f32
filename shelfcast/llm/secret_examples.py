"""Synthetic labelled examples for the secret tagger, since real secrets can't be stored as training data.

Random credentials and harmless lookalikes (hard negatives) are inserted into config snippets and ordinary text.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from shelfcast.llm.secret_features import KEY_PREFIXES

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_CREDENTIAL_NAMES = (
    "password db_password passwd pwd db_pass passphrase secret client_secret token access_token api_key apiKey "
    "private_key auth credential"
).split()
_HARMLESS_NAMES = "commit checksum digest id request_id version order name host path user timeout colour mode".split()
_ASSIGNMENTS = (
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
)


class Example(NamedTuple):
    """A text labelled with the (start, end) span of each secret."""

    text: str
    secrets: Sequence[tuple[int, int]] = ()


def _make_secret_example(prefix: str, secret: str, suffix: str = "") -> Example:
    return Example(prefix + secret + suffix, [(len(prefix), len(prefix) + len(secret))])


def _concat_examples(parts: Sequence[Example], separator: str) -> Example:
    secrets, offset = [], 0
    for part in parts:
        secrets += [(offset + start, offset + end) for start, end in part.secrets]
        offset += len(part.text) + len(separator)
    return Example(separator.join(part.text for part in parts), secrets)


class _ExampleGenerator(Random):
    """Random generator for the components of synthetic examples."""

    def code(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return self.code(string.ascii_lowercase, 2, 10)

    def service_key(self) -> str:
        prefix = self.choice(KEY_PREFIXES)
        if prefix == "eyJ":
            return ".".join(
                start + self.code(_ALPHANUMERIC + "_-", 17, 60)
                for start in (prefix, prefix, "")
            )
        if prefix.isupper():
            return prefix + self.code(string.ascii_uppercase + "234567", 16, 16)
        return prefix + self.code(_ALPHANUMERIC, 20, 48)

    def password(self) -> str:
        return self.choice(
            [
                self.service_key(),
                self.code(_HEX, 12, 64),
                self.code(_ALPHANUMERIC, 7, 40) + self.choice(string.digits),
                self.code(_ALPHANUMERIC + "+/", 22, 60) + self.choice(["", "=", "=="]),
                self.word().title()
                + self.code(string.digits, 2, 4)
                + self.choice("!#$%&*")
                + self.code(_HEX, 3, 6),
            ]
        )

    def harmless_code(self) -> str:
        return self.choice(
            [
                str(uuid.UUID(int=self.getrandbits(128))),
                self.code(string.digits, 1, 19),
                self.code(_HEX, 7, 12),
                ".".join(
                    self.code(string.digits, 1, 3) for _ in range(self.randint(2, 4))
                ),
                f"{self.word()}.{self.randrange(100)}@{self.word()}{self.randrange(10)}.example.com",
                f"https://{self.word()}.example.org/{self.word()}/{self.word()}-{self.randrange(9999)}",
                f"+{self.randrange(99)} ({self.randrange(999)}) 555-{self.randrange(9999)}",
                "".join(self.word().title() for _ in range(self.randint(2, 4)))
                + self.code(string.digits, 0, 2),
                self.choice([str.upper, str.lower, str.title])(
                    self.code(string.ascii_lowercase, 12, 40)
                ),
                self.word(),
            ]
        )

    def statement(self) -> Example:
        prefix, suffix = self.choice(_ASSIGNMENTS)
        name = self.choice([str, str, str.upper])(self.choice(_CREDENTIAL_NAMES))
        factory_weights = {
            lambda: _make_secret_example(
                prefix.format(name), self.password(), suffix
            ): 5,
            lambda: _make_secret_example(
                "", self.service_key(), self.choice(["", "", ".", ","])
            ): 3,
            lambda: _make_secret_example("Authorization: Bearer ", self.password()): 1,
            lambda: _make_secret_example(
                f"postgres://{self.word()}:",
                self.code(_ALPHANUMERIC, 8, 24),
                "@db.example.com",
            ): 1,
            lambda: Example(
                prefix.format(self.choice(_HARMLESS_NAMES))
                + self.harmless_code()
                + suffix
            ): 4,
            lambda: Example(
                prefix.format(name)
                + self.choice(["null", "None", "true", f"${{{name}}}"])
                + suffix
            ): 1,
            lambda: Example(
                f"{name}{self.choice(['', '', ',', '.', ':'])} {self.word()}"
            ): 2,
            lambda: Example(self.harmless_code()): 5,
        }
        return self.choices(list(factory_weights), list(factory_weights.values()))[0]()


def generate_synthetic_examples(
    backgrounds: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples with context from `backgrounds`, which must be secret-free; every fifth is a config snippet."""
    generator, examples = _ExampleGenerator(seed), []
    for index in range(n_examples):
        if index % 5 == 0:
            examples.append(
                _concat_examples([generator.statement() for _ in range(4)], "\n")
            )
            continue
        words = (
            generator.choice(backgrounds).split()
            if backgrounds
            else [generator.word() for _ in range(12)]
        )
        position = generator.randint(0, len(words))
        before = " ".join(words[max(position - 5, 0) : position])
        after = " ".join(words[position : position + 5])
        examples.append(
            _concat_examples(
                [Example(before), generator.statement(), Example(after)], " "
            )
        )
    return examples
