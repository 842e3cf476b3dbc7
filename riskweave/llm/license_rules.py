"""Signature rules for licence detection, loaded from ``license_rules.toml``."""

import re
import tomllib
from importlib import resources
from typing import NamedTuple

# Priority of each rule type, from the strongest evidence to the weakest.
PRIORITIES = {
    "tag": 100,
    "wording": 90,
    "version": 80,
    "name": 60,
    "notice": 50,
    "phrase": 40,
    "hint": 20,
}
TOP_PRIORITY = max(PRIORITIES.values())


class Rule(NamedTuple):
    """A whole-word regex, evaluated only on texts containing a word that starts with one of the keywords."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str

    def label_for(self, match: re.Match[str]) -> str:
        """The label, followed by what the pattern's groups ``version`` and ``later`` caught, as in gpl-2.0-or-later."""
        groups, parts = match.groupdict(), [self.label]
        if version := groups.get("version"):
            parts.append(
                version.replace(" ", ".") if " " in version else f"{version}.0"
            )
        if groups.get("later"):
            parts.append("or-later")
        return "-".join(parts)


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the ``license_rules.toml`` format, ordered by descending priority and then by file order."""
    config = tomllib.loads(text)
    terms = config.get("terms", {})
    return tuple(
        Rule(
            label,
            priority,
            tuple(keywords.split("|")),
            re.sub(r"\$([A-Z]+)", lambda match: terms[match[1]], pattern),
        )
        for rule_type, priority in PRIORITIES.items()
        for label, keywords, pattern in config["rules"].get(rule_type, [])
    )


RULES = parse_rules(
    resources.files(__package__)
    .joinpath("license_rules.toml")
    .read_text(encoding="utf-8")
)
