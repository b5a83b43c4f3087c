"""Recognise licences in texts from known sentences and the order they come in."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licence texts and notices, each with an identifier.
SENTENCES = {
    "mit-name": ("Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "MIT License", "The MIT License"),
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",),
    "apache-name": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "Released under the Apache License, Version 2.0.",
    ),
    "apache-comply": ("you may not use this file except in compliance with the License.",),
    "apache-copy": ("You may obtain a copy of the License at",),
    "gpl3-name": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
    ),
    "gpl-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "gpl-hope": ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",),
    "bsd-redistribute": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    "apache-title": ("Version 2.0, January 2004 http://www.apache.org/licenses/",),
    "bsd-advertise": ("All advertising materials mentioning features or use of this software must display the following acknowledgement:",),
    "isc-grant": tuple(
        f"Permission to use, copy, modify, {and_} distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies." for and_ in ("and/or", "and")
    ),
    "0bsd-grant": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "unlicense-free": ("This is free and unencumbered software released into the public domain.",),
    "mpl-notice": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "If a copy of the MPL was not distributed with this file,",
    ),
    "lgpl3-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "agpl3-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    # The older notices are cut at their semicolons, and before a line that starts with "License".
    "gpl-terms": ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",),
    "lgpl-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public",
    ),
    "version-2-or-later": ("either version 2 of the License, or (at your option) any later version.",),
    "version-2.1-or-later": ("either version 2.1 of the License, or (at your option) any later version.",),
    "version-3-or-later": ("either version 3 of the License, or (at your option) any later version.",),
    "version-2-only": ("version 2 of the License.",),
    "gpl-title": ("GNU GENERAL PUBLIC LICENSE",),
    "lgpl-title": ("GNU LESSER GENERAL PUBLIC LICENSE",),
    "agpl-title": ("GNU AFFERO GENERAL PUBLIC LICENSE",),
    "fsf-1991": (
        "Copyright (C) 1989, 1991 Free Software Foundation, Inc.,",
        "Copyright (C) 1989, 1991 Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
        "Copyright (C) 1989, 1991 Free Software Foundation, Inc., <https://fsf.org/>",
    ),
    "fsf-1999": ("Copyright (C) 1991, 1999 Free Software Foundation, Inc.",),
    "fsf-2007": ("Copyright (C) 2007 Free Software Foundation, Inc.",),
}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Names under which notices and headings speak of a licence.
NAMES = {
    "MIT": ("MIT", "MIT License", "MIT License (MIT)", "The MIT License (MIT)"),
    "Apache-2.0": ("Apache-2.0", "Apache 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0", "Apache License v2.0"),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD 2-Clause License", "BSD-2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": (
        "BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
        'BSD 3-Clause "New" or "Revised" License',
    ),
    "MPL-2.0": ("MPL-2.0", "MPL 2.0 License", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"),
    "ISC": ("ISC", "ISC License", "The ISC License"),
    "Unlicense": ("Unlicense", "The Unlicense"),
    "0BSD": ("0BSD", "BSD Zero Clause License", "Zero-Clause BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"),
    **{
        f"{short}-{v}-{kind}": tuple(
            name + later
            for later in (("",) if kind == "only" else (" or later", " or any later version", " or (at your option) any later version"))
            for name in (f"{long}, version {v[:-2] if v.endswith('.0') else v}", f"{long} version {v}", f"{long} v{v}", f"{long} v{v[:-2] if v.endswith('.0') else v}",
                         f"{long} {v}", f"{short} {v}", f"{short} v{v}", f"{short}v{v[:-2] if v.endswith('.0') else v}", f"{short} version {v[:-2] if v.endswith('.0') else v}")
        ) + (f"{short}-{v}-{kind}",)
        for short, v in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
        for long in (_GNU[short],)
        for kind in ("only", "or-later")
    },
    **{
        f"CC-{part}-{v}": (
            f"CC {part} {v}", f"CC {part} {v} License", f"Creative Commons {name} {v}", f"Creative Commons {name} {v} License",
            f"Creative Commons {name} {v} {'International' if v == '4.0' else 'Unported'} License", f"Creative Commons {name} {v} {'International' if v == '4.0' else 'Unported'}",
        )
        for part, name in _CC.items() for v in ("4.0", "3.0")
    },
}
#: Identifiers of the names' notices.
_NAME_IDS = {"MIT": "mit-name", "Apache-2.0": "apache-name", "GPL-3.0-only": "gpl3-name", "CC-BY-NC-4.0": "cc-by-nc-name", "CC-BY-4.0": "cc-by-name"}
for _license, _names in NAMES.items():
    _id = _NAME_IDS.setdefault(_license, f"{_license.lower()}-name")
    _titles = tuple(n for n in _names if "license" in n.lower() and " " in n)
    SENTENCES[_id] = (*SENTENCES.get(_id, ()), *(f"Licensed under {n}" for n in _names), *_titles)
#: Sequences of sentence identifiers that make up a licence; for each place in a text the first that fits counts.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-name", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("AGPL-3.0-or-later", ("agpl3-free",)),
    ("GPL-2.0-or-later", ("gpl-terms", "version-2-or-later")),
    ("GPL-3.0-or-later", ("gpl-terms", "version-3-or-later")),
    ("GPL-2.0-only", ("gpl-terms", "version-2-only")),
    ("LGPL-2.0-or-later", ("lgpl-terms", "version-2-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "version-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "version-3-or-later")),
    ("GPL-2.0-only", ("gpl-title", "fsf-1991")),
    ("GPL-3.0-only", ("gpl-title", "fsf-2007")),
    ("LGPL-2.1-only", ("lgpl-title", "fsf-1999")),
    ("LGPL-3.0-only", ("lgpl-title", "fsf-2007")),
    ("AGPL-3.0-only", ("agpl-title", "fsf-2007")),
    ("BSD-4-Clause", ("bsd-redistribute", "bsd-advertise", "bsd-endorse")),
    ("BSD-4-Clause", ("bsd-redistribute", "bsd-advertise")),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-endorse",)),
    ("BSD-2-Clause", ("bsd-redistribute",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-free",)),
    ("MPL-2.0", ("mpl-notice",)),
    *((license_, (name,)) for license_, name in _NAME_IDS.items()),
)
#: How notices begin before the name of the licence, in normalised words.
NOTICE_START = (
    "^(?:(?:this|the|all) (?:[0-9a-z]+ ){1,5}(?:is|are) )?(?:(?:made )?available|licen[sc]ed|released|distributed|published|provided) under (?:the terms of )?(?:the |an? )?"
    "|^spdx licen[sc]e identifier |^licen[sc]e (?=[0-9a-z]+(?: [0-9a-z]+){0,4}$)"
)
#: What notices add after the name: where the whole text stands.
NOTICE_END = " see (?:the )?(?:[0-9a-z]+ ){0,3}(?:licen[sc]e|copying)(?: .*)?$"
#: A sentence ends at these marks before white space, at an empty line, before a line that starts with a capital, and after a line with an SPDX identifier.
SENTENCE_END = r"(?<=[.;!?])\s+|\r?\n(?:(?=[\s#*/]*(?:\r?\n|\p{Lu}))|(?<=SPDX-License-Identifier: [^\n]{1,60}\n))"


def normalised(sentence: str) -> str:
    """A sentence as its words in lower case with single spaces; marks are left out, and all notices begin and end alike."""
    words = " ".join(re.findall("[0-9a-z]+", sentence.lower()))
    return re.sub(NOTICE_START, "licensed under ", re.sub(NOTICE_END, "", words))


def license_ids(text: Column, sentences: dict[str, tuple[str, ...]] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order; other sentences are left out."""
    known = F.create_map(*[F.lit(x) for name, all_ in sentences.items() for s in dict.fromkeys(map(normalised, all_)) for x in (s, name)])
    words = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^0-9a-z]+", " "))
    shape = lambda s: F.regexp_replace(F.regexp_replace(words(s), NOTICE_END, ""), NOTICE_START, "licensed under ")
    found = F.transform(F.split(text, SENTENCE_END), lambda s: F.try_element_at(known, shape(s)))
    return F.filter(found, lambda x: x.isNotNull())


def rule_pattern(rules=RULES) -> str:
    """One regular expression on identifiers, each between ``<`` and ``>``, with the rules as ordered alternatives."""
    return "|".join("".join(f"<{re.escape(name)}>" for name in sequence) for _, sequence in rules)


def scan_licenses(docs: DataFrame, text: str = "text", sentences: dict[str, tuple[str, ...]] = SENTENCES, rules=RULES) -> DataFrame:
    """Add ``license_sentences`` (identifiers in order) and ``licenses`` (names in order of appearance, each once).

    Each sentence of the whole text is normalised and looked up among the known
    ones. The identifiers found, in order, are matched from left to right against
    the rules; the first rule that fits at a place takes its sentences. A text
    that shares no word with any known sentence that only licences use is not cut
    up. Null and empty texts have no licence. Columns of these names are replaced.
    """
    names = F.create_map(*[F.lit(x) for license_, sequence in reversed(rules) for x in ("".join(f"<{s}>" for s in sequence), license_)])
    # Every known sentence holds one of these, so no text is lost.
    marker = "(?i)licen[sc]e|permi(?:ssion|tted)|redistribut|copyright|warranty|advertising materials|unencumbered|of the MPL|(?:released|distributed|published|provided|available) under"
    for s in (s for all_ in sentences.values() for s in all_):
        if not re.search(marker, s):
            raise ValueError(f"the sentence has none of the words that texts are searched for first: {s}")
    ids = F.when(F.col(text).rlike(marker), license_ids(F.col(text), sentences)).otherwise(F.array().cast("array<string>"))
    line = F.concat_ws("", F.transform("license_sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))))
    sequences = F.regexp_extract_all(line, F.lit(f"({rule_pattern(rules)})"), F.lit(1))
    return docs.withColumn("license_sentences", ids).withColumn(
        "licenses", F.array_distinct(F.transform(sequences, lambda s: F.element_at(names, s)))
    )
