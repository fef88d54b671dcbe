"""Licences of files: notices compared with templates, then inherited from folders.

The words around every mention of a licence, across line ends, are compared with
templates by the cosine of their sparse TF-IDF vectors. Short licences are templates
as a whole, so that relatives which differ in one clause are told apart; all have
their names and usual headers. A window as long as the template moves over the words, so
names and sentences around the wording don't count. A mention after a "not" is none. A licence file speaks for its folder: files with no notice of their
own take the licence of the nearest folder above them that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from lakepress.session import run_folder, stage

def _gnu(name: str, short: str, version: int | str) -> tuple[str, ...]:
    """Wordings of the GNU licences, from titles, file headers and short mentions."""
    published = f"gnu {name} as published by the free software foundation"
    return (f"gnu {name} version {version}", f"gnu {name} {version}", f"version {version} of the gnu {name}",
            f"{published} either version {version}", f"{published} version {version}",
            f"{short} version {version}", f"{short} {version}")


def _creative_commons(short: str, name: str) -> tuple[str, ...]:
    return f"cc {short} 4", f"creative commons attribution {name} 4", f"creative commons attribution {name} version 4"


# Usual wording of notices by SPDX identifier, as ``terms`` gives it.
TEMPLATES = {
    "Apache-2.0": ("apache license version 2", "apache license 2", "apache 2 license", "license identifier apache 2"),
    "MIT": ("mit license", "license mit", "license identifier mit", "permission is hereby granted free of charge to "
            "any person obtaining a copy of this software"),
    "GPL-2.0": _gnu("general public license", "gpl", 2),
    "GPL-3.0": _gnu("general public license", "gpl", 3),
    "LGPL-2.0": _gnu("library general public license", "lgpl", 2),
    "LGPL-2.1": _gnu("lesser general public license", "lgpl", "2.1"),
    "LGPL-3.0": _gnu("lesser general public license", "lgpl", 3),
    "AGPL-3.0": _gnu("affero general public license", "agpl", 3),
    "MPL-2.0": ("mozilla public license version 2", "mozilla public license 2", "mpl version 2", "mpl 2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license"),
    "ISC": ("isc license", "license isc", "license identifier isc"),
    "0BSD": ("0 bsd", "zero clause bsd"),
    "CC-BY-4.0": _creative_commons("by", ""),
    "CC-BY-SA-4.0": _creative_commons("by sa", "sharealike"),
    "CC-BY-NC-4.0": _creative_commons("by nc", "noncommercial"),
}
_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. """
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose
are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in
contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this
software, even if advised of the possibility of such damage."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """. The software is provided "as is" and the author disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether
in an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""
# Short licences in full, without title and copyright line.
WHOLE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The software is provided
"as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders
be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from,
out of or in connection with the software or the use or other dealings in the software.""",
    "BSD-2-Clause": _REDISTRIBUTION + _BSD_DISCLAIMER,
    "BSD-3-Clause": _REDISTRIBUTION + _NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_NOTICE + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
}
WHOLE_COSINE = 0.85  # least cosine of a whole text: names of holders may differ, clauses may not
# Words of templates that a notice may lack; the others name the licence and its version.
OPTIONAL = frozenset("a and any as either in is of or the this to version with".split())
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying"
ABOUT_LICENCES = re.compile(r"licen[cs]|copyright|spdx|permission\s|redistribution|gpl|\bmpl", re.I)
TERM = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
SPELLINGS = {"licence": "license", "v": "version"}
NEGATIONS = frozenset("not no never isn aren wasn without cannot nor neither".split())
# Words on either side of a mention that belong to its notice: the longest wording.
REACH = max(len(x.split()) for texts in TEMPLATES.values() for x in texts)
# Words in fewer notices than one in so many weigh alike, so weights don't grow with the number of files.
RAREST = 1000


def terms(text: str) -> list[str]:
    """Words and numbers in lower case; 'GPLv3' is 'gpl version 3' and '2.0' is '2'."""
    found = TERM.findall(re.sub(r"(?<=[gm]pl)v(?=\d)", " v ", text.lower()))
    return [SPELLINGS.get(t) or (re.sub(r"(\.0)+$", "", t) if t[0].isdigit() else t) for t in found]


WHOLE_TERMS = {name: terms(text) for name, text in WHOLE_TEXTS.items()}
OPENINGS = frozenset(tuple(words[:2]) for words in WHOLE_TERMS.values())
WHOLE_REACH = max(map(len, WHOLE_TERMS.values()))


def is_negated(words: list[str], at: int) -> bool:
    """Whether a negation stands up to five words before ``at``, with no 'but' in between."""
    for w in reversed(words[max(0, at - 5):at]):
        if w == "but":
            return False
        if w in NEGATIONS:
            return True
    return False


def find_notices(text: str | None) -> list[str]:
    """Runs of words within reach of a mention of a licence, in the order of the text."""
    if not text or not ABOUT_LICENCES.search(text):
        return []
    words, spans = terms(text), []
    for i, w in enumerate(words):
        if ABOUT_LICENCES.search(w) or w == "permission":
            end = i + 1 + (WHOLE_REACH if tuple(words[i:i + 2]) in OPENINGS else REACH)
            if spans and i - REACH <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([max(0, i - REACH), end])
    return [" ".join(words[i:j]) for i, j in spans]


@F.arrow_udf(ArrayType(StringType()))
def _notices(texts: pa.Array) -> pa.Array:
    return pa.array([find_notices(t) for t in texts.to_pylist()], pa.list_(pa.string()))


class Templates:
    """TF-IDF vectors of the templates, with weights from the notices of all files."""

    def __init__(self, n_files: int, files_with: dict[str, int]):
        weight = lambda n: math.log((1 + n_files) / (1 + max(n, n_files / RAREST))) + 1
        self.idf = {t: weight(n) for t, n in files_with.items()}
        self.rare = weight(0)
        self.wordings = []
        for name, texts in TEMPLATES.items():
            for words in map(str.split, texts):
                self.wordings.append((name, len(words), frozenset(words) - OPTIONAL, self.vector(words)))
        self.whole = [(name, words[:2], len(words), self.vector(words)) for name, words in WHOLE_TERMS.items()]

    def vector(self, words: list[str]) -> dict[str, float]:
        v = {t: n * self.idf.get(t, self.rare) for t, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1.0
        return {t: x / norm for t, x in v.items()}

    def cosine(self, words: list[str], wording: dict[str, float]) -> float:
        return round(sum(x * wording.get(t, 0.0) for t, x in self.vector(words).items()), 9)

    def best(self, notices: list[str]) -> tuple[str | None, float]:
        """The closest licence over all notices and its cosine; of equal ones the first in the text.

        Whole texts are compared from their opening words on. Of names and headers those are
        considered whose name and version are in the notice and not negated.
        """
        found = []
        for k, words in enumerate(map(str.split, notices)):
            places = defaultdict(list)
            for i, w in enumerate(words):
                places[w].append(i)
            for name, opening, n, wording in self.whole:
                for i in places.get(opening[0], ()):
                    if words[i:i + 2] == opening:
                        cosine = self.cosine(words[i:i + n], wording)
                        if cosine >= WHOLE_COSINE:
                            found.append((-cosine, k, i, name))
            for name, n, needed, wording in self.wordings:
                if not all(t in places for t in needed):
                    continue
                # Only windows that hold the rarest of the needed words can match.
                at = min((places[t] for t in needed), key=len)
                for i in sorted({i for p in at for i in range(max(0, p - n + 1), p + 1)}):
                    if needed.issubset(window := words[i:i + n]):
                        first = next(j for j, w in enumerate(window, i) if w in needed)
                        if not is_negated(words, first):
                            found.append((-self.cosine(window, wording), k, i, name))
        score, _, _, name = min(found, default=(0.0, 0, 0, None))
        return name, -score


def license_scan(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """``files`` (path, text, ...) without the text, with their licence and where it is from.

    ``license`` is null where nothing applies; ``origin`` is 'notice', 'folder' or
    null; ``cosine`` belongs to the notice. Of several licence files in a folder the
    closest match counts, then the first by name. Null texts have no notice; files
    with a null path inherit nothing.
    """
    folder = run_folder(files.sparkSession, "licenses")
    found = stage(files.withColumn("_f", _notices(F.col("text"))).drop("text"), f"{folder}/notices")
    speaking_files = found.where(F.size("_f") > 0)
    n_files = speaking_files.count()
    # Words in one notice of a thousand are at most a thousand times those of a usual notice.
    counts = (speaking_files.select(F.explode(F.array_distinct(F.split(F.array_join("_f", " "), " "))).alias("t"))
              .groupBy("t").agg(F.count("*").alias("n")).where(F.col("n") * RAREST >= n_files).collect())
    templates = files.sparkSession.sparkContext.broadcast(Templates(n_files, {r["t"]: r["n"] for r in counts}))

    @F.arrow_udf(StructType().add("license", StringType()).add("cosine", DoubleType()))
    def best(notices: pa.Array) -> pa.Array:
        results = [templates.value.best(n) for n in notices.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([k for k, _ in results], pa.string()), pa.array([s for _, s in results], pa.float64())],
            ["license", "cosine"])

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    scored = (found.withColumn("_b", best(F.col("_f"))).drop("_f")
              .withColumns({"_dir": directory, "cosine": F.col("_b.cosine"), "_own": F.when(
                  F.col("_b.cosine") >= min_cosine, F.col("_b.license"))}).drop("_b"))
    scored = stage(scored, f"{folder}/scored")
    is_licence = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    speaking = (scored.where(is_licence & F.col("_own").isNotNull()).groupBy(F.col("_dir").alias("_above"))
                .agg(F.min_by("_own", F.struct(-F.col("cosine"), "path")).alias("_inherited")))
    # Folders are looked up once each, however many files they hold.
    steps = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (scored.where("_own is null").select("_dir").distinct()
               .withColumn("_above", F.explode(F.array_distinct(above))).join(speaking, "_above")
               .groupBy("_dir").agg(F.max_by("_inherited", F.length("_above")).alias("_inherited")))
    return scored.join(nearest, "_dir", "left").withColumns({
        "license": F.coalesce("_own", "_inherited"),
        "origin": F.when(F.col("_own").isNotNull(), "notice").when(F.col("_inherited").isNotNull(), "folder"),
    }).drop("_dir", "_own", "_inherited")
