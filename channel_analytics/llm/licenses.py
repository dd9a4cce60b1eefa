"""License scan: compare notices, headers and whole files with license texts; files inherit from license files above."""

from __future__ import annotations

import re
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import stored

_GNU = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
#: Short notices by which the licenses ask to be named.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms",
    "CC-BY-4.0": "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    **{key: f"This work is licensed under the GNU {name}, version {version}." for key, (name, version) in _GNU.items()},
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.

You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files. Licenses without one are repeated whole, so their texts serve.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{key: _GNU_HEADER.format(*names) for key, names in _GNU.items()},
}
LEAST_COSINE = 0.6
#: What every license text, header or notice mentions.
MENTION = r"(?i)licen[sc]e|copyright|spdx|public domain|redistribution|permission is hereby granted"
#: Names of license files, which speak for their directory.
FILE_NAME = r"(?i)(^|/)([^/]*-)?((un)?licen[sc]e|copying)(-[^/]*|\.(lesser|txt|md|rst|html?))?$"
#: Comments of the usual programming languages; lines that are comments each count together.
COMMENT = (
    r'(?s:/\*.*?\*/|<!--.*?-->|""".*?""")'
    r"|(?m:(?:^[ \t]*(?:#|//|--|;|%|\.\.)[^\n]*\n?)++)"
)
#: A line without letters and digits ends a paragraph, in comments as well.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_ID = r"\(*[\w.+-]*[\w+]\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({_ID}(?: (?:AND|OR|WITH) {_ID})*)"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _templates() -> list[tuple[str, str, str]]:
    """License, form and text of every template."""
    folder = package_files(__package__) / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}
    # The Affero license repeats the text of the GPL under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub("(?i)general public license", "Affero General Public License", texts["GPL-3.0"])
    forms = {"notice": NOTICES.items(), "header": HEADERS.items(), "text": texts.items()}
    return [(name, form, text) for form, named in forms.items() for name, text in named]


def _template_weights(spark: SparkSession, templates: list[tuple[str, str, str]]) -> DataFrame:
    """Unit TF-IDF vector of every template, as one row for each term. The templates are the collection."""
    rows = spark.createDataFrame(templates, "license string, form string, body string")
    words = rows.select("license", "form", F.explode(terms(F.col("body"))).alias("term"))
    words = words.groupBy("license", "form", "term").count()
    held = words.groupBy("term").agg((F.log(F.lit(len(templates) + 1) / F.count("*")) + 0.1).alias("idf"))
    weighed = words.join(held, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norms = weighed.groupBy("license", "form").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norms, ["license", "form"]).select(
        "license", "form", "term", "idf", (F.col("weight") / F.col("norm")).alias("weight")
    )


def scan_licenses(files: DataFrame) -> DataFrame:
    """Find the license of every file: its own, or that of the nearest license file above it.

    `files` has doc_id, path and text; other columns are ignored. An SPDX tag names the file's license. Without
    one, the whole text and each comment, paragraph and line that speaks of a license are compared with full
    license texts, standard headers and short notices by the cosine of their TF-IDF vectors; the most similar
    license from 0.6 on is the file's own. Files without one inherit from the nearest directory on their path
    that has a license file: one named so, or one that is as a whole a license text or notice.
    Returns doc_id, license, similarity, and inherited_from (the directory, or null).

    Null and empty texts have no license of their own; a null path inherits nothing. Ties go to the license
    first in the alphabet. Repeated rows are judged each.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.concat(F.split(text, "\n"), F.split(text, PARAGRAPH_END), F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)))
    parts = F.array_except(F.filter(parts, lambda part: part.rlike(MENTION)), F.array(text))
    # The whole text comes first.
    parts = F.concat(F.array(text), parts)
    tag = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(-only|-or-later|\+)(?=$|[ )])", "")
    files = files.select(
        F.monotonically_increasing_id().alias("file_no"),
        "doc_id",
        "path",
        F.when(tag != "", tag).alias("tag"),
        F.when(text.rlike(MENTION), parts).alias("parts"),
    )
    files = stored(files, "license-parts")

    # Equal parts are compared once; each is hashed, so that none is carried through the joins.
    parts = files.select("file_no", F.posexplode("parts").alias("at", "part")).withColumn("part_key", F.xxhash64("part"))
    templates = _templates()
    weights = stored(_template_weights(files.sparkSession, templates), "templates")
    known = weights.select("term", "idf").distinct()
    counted = parts.select("part_key", "part").distinct().select("part_key", F.explode(terms(F.col("part"))).alias("term"))
    counted = counted.groupBy("part_key", "term").count().join(F.broadcast(known), "term", "left")
    unknown = F.log(F.lit(len(templates) + 1.0))
    counted = counted.withColumn("weight", F.col("count") * F.coalesce("idf", unknown)).drop("idf", "count")
    counted = stored(counted, "part-terms")
    norms = counted.groupBy("part_key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    there = weights.select("term", "license", "form", F.col("weight").alias("there"))
    similar = counted.join(F.broadcast(there), "term").groupBy("part_key", "license", "form")
    similar = similar.agg(F.sum(F.col("weight") * F.col("there")).alias("dot")).join(norms, "part_key")
    similar = similar.withColumn("similarity", F.col("dot") / F.col("norm")).filter(F.col("similarity") >= LEAST_COSINE)
    best = F.min(F.struct((-F.col("similarity")).alias("rank"), "license")).alias("best")
    similar = similar.groupBy("part_key").agg(best, F.bool_or(F.col("form") != "header").alias("is_license"))
    own = parts.select("file_no", "at", "part_key").join(similar, "part_key").groupBy("file_no").agg(
        F.min("best").alias("best"), F.bool_or((F.col("at") == 0) & F.col("is_license")).alias("is_license")
    )
    own = files.drop("parts").join(own, "file_no", "left").select(
        "file_no",
        "doc_id",
        "path",
        F.coalesce("tag", "best.license").alias("own"),
        F.when(F.col("tag").isNotNull(), 1.0).otherwise(-F.col("best.rank")).alias("similarity"),
        (F.coalesce("is_license", F.lit(False)) | F.col("path").rlike(FILE_NAME)).alias("is_license"),
    )
    files = stored(own, "own-licenses")

    above = files.filter("own is not null and is_license and path is not null")
    above = above.select(F.regexp_replace("path", "/?[^/]*$", "").alias("directory"), "own", "similarity")
    above = above.groupBy("directory").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "own")).alias("given"))

    steps = F.split("path", "/")
    parents = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("directory"))
    )
    heirs = files.filter("own is null and path is not null").select("file_no", F.explode(parents).alias("p"))
    heirs = heirs.select("file_no", "p.*").join(above, "directory").groupBy("file_no").agg(
        F.max(F.struct("depth", "directory", "given.own", "given.rank")).alias("heir")
    )
    return files.join(heirs, "file_no", "left").select(
        "doc_id",
        F.coalesce("own", "heir.own").alias("license"),
        F.coalesce("similarity", -F.col("heir.rank")).alias("similarity"),
        F.col("heir.directory").alias("inherited_from"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """License of every document. A source is a root directory, with one directory for each language."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")), F.col("doc_id").cast("string"))
    return scan_licenses(docs.select("doc_id", path.alias("path"), "text"))
