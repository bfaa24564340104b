"""Licences of files, from their notices or from the directories above them.

Notices are the lines, paragraphs and comments that speak of a licence and the
whole text of licence files.  An SPDX line names its licence; other notices are
compared with full licence texts, standard headers and usual sentences by the
cosine of their TF-IDF vectors.  Equal notices are compared once.  A file without a notice of its own
inherits from the nearest directory above it that has a licence file.  A licence
file that matches nothing counts as ``UNKNOWN``, and so do the files below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTENCES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.
You should have received a copy of the GNU {0} Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def usual_notices() -> list[tuple[str, str]]:
    """``(SPDX licence identifier, notice)``: several notices for most licences, full texts included."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
             for f in package_files("tarmac.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    gnu = [(name, part.format(*of)) for name, of in _GNU.items() for part in (_GNU_GRANT, f"{_GNU_GRANT}\n{_GNU_REST}")]
    commons = [(f"CC-{code}-4.0", notice) for code, name in _CREATIVE_COMMONS.items() for notice in (
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.")]
    return [*_SENTENCES.items(), ("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER), *gnu, *commons, *sorted(texts)]


#: The licence of a licence file that is like no template.
UNKNOWN = "unknown"
_NOTICE = r"(?i)\b(licen[cs]e|copyright|public domain)"
_SPDX = r"SPDX-License-Identifier:\s*\(?([\w.+-]+(?:\s+(?:AND|OR|WITH)\s+[\w.+-]+)*)"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--)"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def _key(notice: str) -> Column:
    """Stands for a notice in joins and groups, so that long texts do not travel with each of their terms."""
    return F.unhex(F.md5(notice))


def _weights(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("term")
                        ).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def match_notices(notices: DataFrame, templates: Sequence[tuple[str, str]], least: float = 0.75) -> DataFrame:
    """``(key, licence, score)``: the closest template of each distinct ``notice`` with a cosine of ``least`` or more."""
    notices = notices.select(_key("notice").alias("key"), "notice").dropDuplicates(["key"])
    known = notices.sparkSession.createDataFrame(
        [(i, *t) for i, t in enumerate(templates)], "template int, licence string, notice string")
    names = F.broadcast(known.select("template", "licence"))
    spdx = F.regexp_replace(F.regexp_extract("notice", _SPDX, 1), r"-only|-or-later|\+", "")
    named = notices.select("key", spdx.alias("licence"), F.lit(1.0).alias("score")).filter("licence != ''")
    terms, known = _weights(notices, "key").checkpoint(), _weights(known, "template")
    df = terms.select("term").unionByName(known.select("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = notices.agg((F.count(F.lit(1)) + len(templates)).alias("total"))

    def scaled(rows: DataFrame, key: str) -> DataFrame:
        # A one-row table carries the number of texts.
        return rows.join(df, "term").join(F.broadcast(total)).select(
            key, "term", (F.col("tf") * (1 + F.log((1 + F.col("total")) / F.col("df")))).alias(f"{key}_w"))

    def norms(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.sqrt(F.sum(F.col(f"{key}_w") * F.col(f"{key}_w"))).alias(f"{key}_norm"))

    terms, known = scaled(terms, "key"), scaled(known, "template")
    scores = (
        terms.join(known, "term").groupBy("key", "template").agg(F.sum(F.col("key_w") * F.col("template_w")).alias("dot"))
        .join(norms(terms, "key"), "key").join(F.broadcast(norms(known, "template")), "template").join(names, "template")
        .select("key", "licence", F.round(F.col("dot") / F.col("key_norm") / F.col("template_norm"), 9).alias("score"))
    )
    return scores.filter(F.col("score") >= least).unionByName(named).groupBy("key").agg(
        F.max_by(F.struct("licence", "score"), F.struct("score", "licence")).alias("m")).select("key", "m.*")


def file_licences(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None, least: float = 0.75) -> DataFrame:
    """``(path, licence, score, licensed_by)`` for every file of ``files`` (``path``, ``text``).

    ``licensed_by`` is the file itself or the licence file inherited from; all
    three are null where none is found.  ``UNKNOWN`` has a score of 0 and gives
    way to any other licence in the same directory.  ``templates`` are ``usual_notices()`` unless given.  Of several notices the closest to a
    template counts, ties by name.  Null texts hold no notice, null paths
    inherit nothing, and rows that repeat a path share their notices.
    """
    def comments(block: Column) -> Column:
        return F.array_join(F.filter(F.split(block, r"\r?\n"), lambda x: x.rlike(_COMMENT)), "\n")

    templates = usual_notices() if templates is None else templates
    blocks = F.filter(F.split("text", r"\r?\n[ \t]*\r?\n"), lambda x: x.rlike(_NOTICE))
    lines = F.filter(F.concat(F.split("text", r"\r?\n"), blocks, F.transform(blocks, comments)), lambda x: x.rlike(_NOTICE))
    notices = files.filter(F.col("text").rlike(_NOTICE)).select("path", F.explode(F.array_distinct(F.when(
        F.col("path").rlike(_LICENCE_FILE), F.array_append(lines, F.col("text"))).otherwise(lines))).alias("notice")).checkpoint()
    own = notices.select("path", _key("notice").alias("key")).join(match_notices(notices, templates, least), "key").groupBy("path").agg(
        F.max_by(F.struct("licence", "score"), F.struct("score", "licence")).alias("m")).select(
        "path", "m.*").checkpoint()
    unlike = files.filter(F.col("path").rlike(_LICENCE_FILE)).select("path").distinct().join(own, "path", "left_anti")
    own = own.unionByName(unlike.select("path", F.lit(UNKNOWN).alias("licence"), F.lit(0.0).alias("score")))

    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    directories = own.filter(F.col("path").rlike(_LICENCE_FILE)).groupBy(parent.alias("directory")).agg(
        F.max_by(F.struct("licence", "score", F.col("path").alias("licensed_by")), F.struct("score", "licence", "path")).alias("m"))
    steps = F.split("own_directory", "/")
    above = (
        files.filter(F.col("path").isNotNull()).select(parent.alias("own_directory")).distinct()
        .select("own_directory", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
        .withColumn("directory", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
        .join(directories, "directory").groupBy("own_directory").agg(F.max_by("m", "depth").alias("inherited"))
    )
    found = F.when(F.col("licence").isNotNull(), F.struct("licence", "score", F.col("path").alias("licensed_by"))).otherwise(
        F.col("inherited"))
    return (
        files.select("path").join(own, "path", "left").withColumn("own_directory", parent).join(above, "own_directory", "left")
        .select("path", found.alias("f")).select("path", "f.*")
    )
