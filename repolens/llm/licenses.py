"""License notices in documents, with SQL functions only.

A license is known by templates: one-line notices, file headers and full texts.
A template is found where enough of its word pairs stand in a stretch about as
long as the template.  Documents are first reduced to those that have enough of
the template's rarer pairs, which no document with the notice can lack; a sweep
over the places of all its pairs then finds the stretch with the largest share.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.storage import save

#: Notices by which texts name their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
}


def known_templates() -> list[tuple[str, str]]:
    """(license, text) of the notices, and of the file headers and full texts
    that come with this package."""
    folder = files(__package__) / "license_texts"
    texts = [entry for part in (folder, folder / "headers") for entry in part.iterdir() if entry.name.endswith(".txt")]
    return [*TEMPLATES.items(), *sorted((entry.name.removesuffix(".txt"), entry.read_text("utf-8")) for entry in texts)]


def _pairs(text: Column, pair) -> Column:
    """``pair`` of all neighbouring words of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    # The words are bound to a name, so that they are split once.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), pair))))


def template_table(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """One row for each distinct word pair of each template: template, license,
    pair, n (distinct pairs), stretch (places in which they must stand), and for
    the rarer pairs needed: how many of these a text with the notice has."""
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(templates)], "template int, license string, notice string")
    pairs = rows.select("template", "license", F.posexplode(_pairs(F.col("notice"), lambda a, b: F.struct(
        F.xxhash64(a, b).alias("pair"), (F.length(a) + F.length(b)).alias("letters")))))
    whole = Window.partitionBy("template")
    known = (pairs.groupBy("template", "license", "col.pair").agg(F.max("col.letters").alias("letters"), F.max("pos").alias("pos"))
             .withColumn("n", F.count("*").over(whole)).withColumn("length", F.max("pos").over(whole) + 1)
             # Long words are rare, and so are their pairs.
             .withColumn("place", F.row_number().over(whole.orderBy(F.desc("letters"), "pair"))))
    missing = F.col("n") - F.ceil(F.col("n") * least - 1e-9)
    rare = F.greatest(F.ceil(F.col("n") / 2), missing + 1)
    return known.select("template", "license", "pair", "n", (F.col("length") + F.floor(F.col("length") / 4) + 8).cast("int").alias("stretch"),
                        F.when(F.col("place") <= rare, rare - missing).alias("needed"))


def _stretches(places: DataFrame, least: float) -> DataFrame:
    """Notices among the places (text_id, template, pair, pos, ...) of template
    pairs: found (distinct pairs in the best stretch), start and end (its first
    and last pair)."""
    one = ["doc_id", "text_id", "template", "license", "n", "stretch"]
    # A pair counts from its place on, until it stands there again or is a
    # stretch behind.
    again = F.lead("pos").over(Window.partitionBy(*one, "pair").orderBy("pos"))
    until = F.least(again, F.col("pos") + F.col("stretch"))
    steps = places.select(*one, F.col("pos"), until.alias("until")).select(*one, F.inline(F.array(
        F.struct(F.col("pos").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))))
    order = Window.partitionBy(*one).orderBy("at")
    held = (steps.groupBy(*one, "at").agg(F.sum("step").alias("step"))
            .withColumn("held", F.sum("step").over(order)).withColumn("next", F.lead("at").over(order))
            .withColumn("enough", F.col("held") >= F.col("n") * least - 1e-9)
            .withColumn("notice", F.sum(F.when(F.col("enough"), 0).otherwise(1)).over(order)).where("enough"))
    best = F.max("held").over(Window.partitionBy(*one, "notice"))
    return (held.withColumn("found", best).where("held = found").groupBy(*one, "notice", "found")
            .agg(F.min("at").alias("end"), (F.max("next") - F.col("stretch")).alias("start")))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, license, containment, place) for every license found.

    A license counts when at least ``least`` of the distinct word pairs of one
    of its templates stand in a stretch a quarter and eight words longer than
    the template; containment is the largest such share in the document, and
    place a word pair near the notice's start.  Where licenses share their wording,
    one does not count if another, of which more stands there, accounts for all
    that was found of it.  Null or empty texts have none.  Repeated rows of a
    doc_id give one row for each license."""
    spark = docs.sparkSession
    known = save(template_table(spark, list(templates.items()) if templates else known_templates(), least), "license-pairs")
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    pairs = _pairs(F.col("text"), lambda a, b: F.xxhash64(a, b))
    rare = F.broadcast(known.where("needed is not null").select("template", "pair", "needed"))
    likely = save(texts.select("text_id", F.explode(F.array_distinct(pairs)).alias("pair")).join(rare, "pair")
                  .groupBy("text_id", "template", "needed").count().where("count >= needed")
                  .groupBy("text_id").agg(F.collect_list("template").alias("templates")), "license-candidates")
    places = (texts.join(likely, "text_id").select("doc_id", "text_id", "templates", F.posexplode(pairs).alias("pos", "pair"))
              .join(F.broadcast(known.drop("needed")), "pair").where(F.array_contains("templates", F.col("template")))
              .drop("templates"))
    found = save(_stretches(places, least), "license-notices")

    other = known.select(F.col("template").alias("by"), F.col("license").alias("by_license"), "pair")
    shared = (known.join(other, "pair").where("license != by_license").groupBy("template", "by", "n").count()
              .where(F.col("count") >= F.col("n") * least - 1e-9).select("template", "by", F.col("count").alias("shared")))
    by = found.select("text_id", *[F.col(c).alias(f"by_{c}") for c in ("template", "found", "start", "end")])
    explained = (found.join(F.broadcast(shared), "template").join(by.withColumnRenamed("by_template", "by"), ["text_id", "by"])
                 .where("found <= shared and found < by_found and start <= by_end and end >= by_start")
                 .select("text_id", "template", "notice").distinct())
    return (found.join(explained, ["text_id", "template", "notice"], "left_anti")
            .withColumn("containment", F.col("found") / F.col("n")).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"),
                 F.min_by("start", F.struct(-F.col("containment"), "start")).cast("int").alias("place")))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the whole texts of all documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
