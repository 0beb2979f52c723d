"""Signature rules for licence statements.

Every rule is a regular expression over lower-case words divided by single
spaces, starting at the phrase's first word. Names are written by hand; the
sentences they occur in are shared by all of them.
"""

from __future__ import annotations

from typing import NamedTuple

# Words of the longest phrase a rule may match.
LONGEST = 16


class Rule(NamedTuple):
    """``priority`` 1 is the strongest; ``keyword`` is a word every match contains."""

    label: str
    priority: int
    keyword: str
    pattern: str

    @property
    def first(self) -> str:
        return self.pattern.split(" ")[0]


# Phrases that are counted at every place, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, a word every form of the name contains, and the forms of the name.
NAMES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-0", "0", "mit 0"),
    ("x11", "x11", "(?:mit )?x11"),
    ("apache-2", "apache", "apache (?:(?:software )?licen[cs]e )?(?:version |v)?2(?: 0)?"),
    ("apache-1.1", "apache", "apache (?:software licen[cs]e )?(?:version |v)?1 1"),
    ("gpl-2", "gnu", "gnu general public licen[cs]e (?:version |v)2(?: 0)?"),
    ("gpl-3", "gnu", "gnu general public licen[cs]e (?:version |v)3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl (?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl (?:version |v)?3(?: 0)?"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[cs]e (?:version |v)2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public licen[cs]e (?:version |v)3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl (?:version |v)?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl (?:version |v)?3(?: 0)?"),
    ("agpl-3", "gnu", "gnu affero general public licen[cs]e(?: (?:version |v)3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: (?:version |v)?3(?: 0)?)?"),
    ("gfdl", "gnu", "gnu free documentation licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause) bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause) bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause) bsd"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e (?:version |v)?1 1"),
    ("mpl-2", "mpl", "mpl (?:version |v)?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: (?:version |v)?1(?: 0)?)?"),
    ("cddl-1", "distribution", "common development and distribution licen[cs]e"),
    ("eupl-1.2", "union", "european union public licen[cs]e"),
    ("eupl-1.2", "eupl", "eupl(?: 1 2)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost software licen[cs]e(?: (?:version )?1 0)?"),
    ("artistic-2", "artistic", "artistic licen[cs]e (?:version )?2(?: 0)?"),
    ("artistic-1", "artistic", "artistic licen[cs]e (?:version )?1(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python (?:software foundation )?licen[cs]e"),
    ("python-2", "psf", "psf (?:software foundation )?licen[cs]e"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ofl-1.1", "sil", "sil open font licen[cs]e(?: (?:version )?1 1)?"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("odbl-1", "database", "open database licen[cs]e"),
    ("odbl-1", "odbl", "odbl(?: 1 0)?"),
    ("odc-by-1", "odc", "odc by(?: 1 0)?"),
    ("pddl-1", "pddl", "pddl(?: 1 0)?"),
    ("openrail-m", "openrail", "(?:creativeml )?openrail(?: m)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
]

# The parts a Creative Commons licence may combine, by their letters and their words.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative|ativ)(?:e?s)?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative|ativ)(?:e?s)?",
}

# Sentences a name stands in, with their priority; each begins with a fixed word.
SENTENCES = [
    (1, "spdx license identifier {}"),
    (2, "licen[cs]ed under (?:the )?(?:terms of the )?{}(?: licen[cs]e)?"),
    (2, "released under (?:the )?(?:terms of the )?{}(?: licen[cs]e)?"),
    (2, "distributed under (?:the )?(?:terms of the )?{}(?: licen[cs]e)?"),
    (2, "available under (?:the )?(?:terms of the )?{}(?: licen[cs]e)?"),
    (2, "under (?:the )?(?:terms of the )?{} licen[cs]e"),
    (2, "licen[cs]e {}"),
]

# Sentences from the licences' own texts, and names without a version.
TEXTS = [
    Rule("mit", 1, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    Rule("isc", 1, "permission", "permission to use copy modify and or distribute this software for any purpose"),
    Rule("bsd-3-clause", 1, "redistribution", "redistribution and use in source and binary forms"),
    Rule("gpl", 2, "redistribute", "this program is free software you can redistribute it and or modify it"),
    Rule("gpl", 3, "gnu", "gnu general public licen[cs]e"),
    Rule("lgpl", 3, "gnu", "gnu lesser general public licen[cs]e"),
    Rule("apache", 3, "apache", "apache (?:software )?licen[cs]e"),
    Rule("mpl", 3, "mozilla", "mozilla public licen[cs]e"),
    Rule("epl", 3, "eclipse", "eclipse public licen[cs]e"),
    Rule("bsd", 3, "bsd", "bsd licen[cs]e"),
    Rule("mit", 3, "mit", "mit licen[cs]e"),
    Rule("public-domain", 2, "domain", "dedicated to the public domain"),
    Rule("public-domain", 3, "domain", "public domain"),
    Rule("proprietary", 2, "reserved", "all rights reserved"),
]


def license_rules() -> list[Rule]:
    """All rules: every name in every sentence, the Creative Commons family, and the texts' own words."""
    names = list(NAMES)
    for letters, words in CREATIVE_COMMONS.items():
        version = "(?: (?:[1-4] 0|2 5))?"
        names.append((f"cc-{letters.replace(' ', '-')}", "cc", f"cc {letters}{version}"))
        names.append((f"cc-{letters.replace(' ', '-')}", "commons", f"creative commons {words}{version}"))
    rules = [Rule(label, priority, keyword, sentence.format(f"(?:{name})"))
             for label, keyword, name in names for priority, sentence in SENTENCES]
    rules += [Rule(label, 2, "cc", name) for label, keyword, name in names if keyword == "cc"]
    rules += [Rule(label, 2, "commons", name) for label, keyword, name in names if keyword == "commons"]
    return rules + TEXTS
