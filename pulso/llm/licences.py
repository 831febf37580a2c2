"""Finding licence notices in texts and naming their licence family.

Each paragraph (line) is compared with notice templates by its telling word pairs, those that are not made
of function words and numbers alone. Paragraphs that are like a template, or that speak of a licence,
copyright, permission or redistribution, are scored by a multinomial logistic regression over these pairs,
learned from the templates and from all ordinary paragraphs. A family is named only if its probability exceeds
what all but a few held-out ordinary paragraphs reach, and if the paragraph is like that family's templates;
otherwise the notice is ``unknown``. A paragraph like no template could not be named, so none is lost unscored.

Defined results: NULL and empty texts have no notices; repeated paragraphs and rows are reported each time;
of equally probable families the first by name wins; an empty table gives no rows; other columns stay out.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import land, let, whole_text

#: Usual wordings of notices, by family: short ones, and the paragraphs of the longer notices and licences in full.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.", "Apache License, Version 2.0, January 2004",
        "Lizenziert unter der Apache-Lizenz 2.0.", "Publicado bajo la licencia Apache 2.0.", "Publié sous licence Apache 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License."],
    "bsd": [
        "Released under the BSD 3-Clause License.", "Licensed under the BSD License.", "Use of this source code is governed by a BSD-style license.",
        "Lizenziert unter der BSD-Lizenz.", "Publicado bajo la licencia BSD.", "Publié sous licence BSD.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
        "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
        "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "cc-by": [
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Lizenziert unter CC BY 4.0.", "Publicado bajo CC BY 4.0.", "Publié sous CC BY 4.0."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Lizenziert unter CC BY-NC 4.0.", "Publicado bajo CC BY-NC 4.0.", "Publié sous CC BY-NC 4.0."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Lizenziert unter CC BY-SA 4.0.", "Publicado bajo CC BY-SA 4.0.", "Publié sous CC BY-SA 4.0."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License.",
        "Licensed under GPLv3.", "Released under the GPL v3.", "Licensed under the GNU GPL.",
        "Lizenziert unter der GPLv3.", "Publicado bajo la licencia GPLv3.", "Publié sous licence GPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
        "or FITNESS FOR A PARTICULAR PURPOSE.",
        "See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Lizenziert unter der MIT-Lizenz.", "Publicado bajo la licencia MIT.", "Publié sous licence MIT.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
        "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "reserved": [
        "All rights reserved.", "No part of this work may be reproduced without permission.",
        "Alle Rechte vorbehalten.", "Todos los derechos reservados.", "Tous droits réservés."],
}

#: Ordinary sentences that speak of licences, copyright or permission without being notices.
MENTIONS = [
    "She lost her driving licence and had to apply for a new one.", "He asked for permission to leave the room.",
    "Copyright law protects the authors of books and films.", "The city grants a licence to every taxi driver.",
    "The lawyer explained what a software license is and why it matters.", "You need written permission from your parents to join the trip.",
    "The redistribution of wealth was the main subject of the debate.", "The court found that the copyright had expired long ago.",
    "Many companies compare the MIT License with other licenses before they choose one.", "The table was reserved for all guests with rights of way.",
    "Critics say that the general public does not read any license.", "The fishing licence costs more this year than last year.",
    "Er hat seinen Führerschein und die Lizenz als Trainer verloren.", "Das Urheberrecht schützt Werke der Literatur und Kunst.",
    "El club perdió la licencia para jugar en primera división.", "Los derechos de autor duran muchos años.",
    "Le restaurant a perdu sa licence après le contrôle.", "Il faut une autorisation pour entrer dans le parc.",
]

#: Paragraphs that speak of these things are reported even if they are like no template.
SUBJECT = ("(?iu)licen[cs]e|licencia\\b|lizenz|copyright|urheberrecht|permission|redistribut|rights reserved|rechte vorbehalten"
           "|derechos reservados|droits réservés")

#: Words that tell nothing of a notice, nor do pairs of them or of numbers.
FUNCTION_WORDS = set("""a all an and any are as at be but by for from has have if in is it its may no not of on or so that the their this to under was
    which will with you your bajo das de del dem den der des die du el en et la las le les los por sous un una und unter y""".split())

#: All ordinary paragraphs of a kind together weigh at most as much as so many notices, so that they don't drown the templates.
ORDINARY_WEIGHT = 2000

#: A paragraph is like a family's templates if this share of its own telling pairs, and FEWEST at least, are theirs, or if it holds this
#: share of one template. A template with fewer pairs than LONG must be there in full: the bare name of a licence is no notice.
UNKNOWN, SIMILAR, FEWEST, LONG = "unknown", 0.6, 2, 12

#: "Licensed under" stands for each of these.
VERBS = ["Licensed", "Released", "Distributed", "Published", "Available"]


#: The line breaks between paragraphs.
PARAGRAPH_END = r"(?<=[.!?]|[.!?][\s\"')])[ \t\r]*\n|\n[ \t\r]*\n"


def telling(pair: tuple[str, str]) -> bool:
    return any(not word.isdigit() and word not in FUNCTION_WORDS for word in pair)


def template_pairs(text: str) -> list[str]:
    """The telling pairs of a template, as ``word_pairs`` has them."""
    found = re.findall(r"[^\W\d_]+|\d+", text.lower())
    return list(dict.fromkeys(" ".join(pair) for pair in zip(found, found[1:]) if telling(pair)))


WORDINGS = {family: list(dict.fromkeys(text.replace("Licensed under", f"{verb} under") for text in texts for verb in VERBS))
            for family, texts in TEMPLATES.items()}
PAIRS = {family: [template_pairs(text) for text in texts] for family, texts in WORDINGS.items()}
KNOWN_PAIRS = sorted({pair for texts in PAIRS.values() for pairs in texts for pair in pairs})
KNOWN_WORDS = sorted({word for pair in KNOWN_PAIRS for word in pair.split() if telling((word,))})


def words(text: Column) -> Column:
    """Runs of letters and runs of digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))


def word_pairs(found: Column) -> Column:
    """The different pairs of neighbouring words that are telling."""
    def dull(word: Column) -> Column:
        return word.isin(sorted(FUNCTION_WORDS)) | word.rlike(r"^\p{N}")

    pairs = F.zip_with(F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, F.lit(2), F.size(found)),
                       lambda a, b: F.when(~(dull(a) & dull(b)), F.concat_ws(" ", a, b)))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def likeness(known: Column, count: Column) -> Column:
    """For each family, by name, how much a paragraph is like its templates, from 0 to 1.

    ``known`` are those of its ``count`` telling pairs that templates have.
    """
    def shared(template: list[str]) -> Column:
        return F.size(F.array_intersect(known, F.split(F.lit("\n".join(template)), "\n")))

    def held(template: list[str]) -> Column:
        return shared(template) / len(template) if len(template) >= LONG else (shared(template) == len(template)).cast("double")

    def family(templates: list[list[str]]) -> Column:
        own = shared(sorted({pair for template in templates for pair in template}))
        return F.greatest(*map(held, templates), F.when(own >= FEWEST, own / count))

    return F.array(*[family(PAIRS[name]) for name in sorted(PAIRS)])


def compared(texts: DataFrame) -> DataFrame:
    """``texts`` with ``pairs``, the telling pairs that templates have too, and ``alike``, the likeness to each family.

    Texts without any word of the templates' telling pairs have none of these pairs: they are not looked at further.
    """
    def measured(pairs: Column) -> Column:
        known = F.filter(pairs, lambda pair: pair.isin(KNOWN_PAIRS))
        return let(known, lambda k: F.struct(k.alias("pairs"), F.when(F.size(k) >= FEWEST, likeness(k, F.size(pairs))).alias("alike")))

    found = let(words(F.col("text")), lambda w: F.when(F.exists(w, lambda word: word.isin(KNOWN_WORDS)), let(word_pairs(w), measured)))
    return texts.withColumn("_found", found).select(
        *texts.columns, F.coalesce("_found.pairs", F.array().cast("array<string>")).alias("pairs"),
        F.coalesce("_found.alike", F.array(*[F.lit(0.0)] * len(PAIRS))).alias("alike"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text) for every non-empty paragraph of ``docs``, numbered from 0.

    A paragraph ends at a blank line or at a line that ends a sentence; other line breaks only wrap it.
    """
    return docs.select("doc_id", F.posexplode(F.split(whole_text("text"), PARAGRAPH_END)).alias("paragraph", "text")).filter("trim(text) != ''")


def for_model(texts: DataFrame) -> DataFrame:
    """Compared ``texts`` as the model needs them: ``scored``, ``held`` (out of learning) and, of those that are not scored, only the pairs."""
    scored = (F.array_max("alike") >= SIMILAR) | F.col("text").rlike(SUBJECT)
    marked = texts.withColumns({"scored": scored, "held": F.xxhash64("text") % 2 == 0})
    kept = [F.when(F.col("scored"), F.col(name)).alias(name) for name in texts.columns if name != "pairs"]
    return marked.select(*kept, F.array_sort("pairs").alias("pairs"), "scored", "held")


class LicenceModel:
    """A classifier of notices with a calibrated unknown class.

    Every paragraph of ``docs`` and ``spoken`` that is like no template is an ordinary example; half of them are held
    out for the threshold. ``docs`` are documents, ``spoken`` compared paragraphs of the kind that is scored, whose
    repeats count once. The model sees a paragraph's pairs alone, so equal sets of pairs are one example with their number.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, spoken: DataFrame):
        self.families = [UNKNOWN, *sorted(TEMPLATES)]
        self.counts = HashingTF(inputCol="pairs", outputCol="_features", numFeatures=1 << 14, binary=True)
        # Notices also stand within other text, so each template is learned alone, without its first words and between ordinary sentences.
        notices = [(self.families.index(family), text) for family, texts in WORDINGS.items() for i, t in enumerate(texts) for text in (
            *(" ".join(t.split()[cut:]) for cut in (0, 1, 2)), f"{MENTIONS[i % len(MENTIONS)]} {t} {MENTIONS[(i + 1) % len(MENTIONS)]}")]
        plain = (docs if "scored" in docs.columns else for_model(compared(paragraphs(docs)))).filter("not scored").select("held", "pairs")
        speaking = spoken.filter(F.array_max("alike") < SIMILAR).select("text", F.array_sort("pairs").alias("pairs")).dropDuplicates(["text"])
        mentions = compared(spark.createDataFrame([(t,) for t in MENTIONS], "text string"))
        kinds = {"plain": plain, "speaking": speaking.select((F.xxhash64("text") % 2 == 0).alias("held"), "pairs"),
                 "mention": mentions.select((F.xxhash64("text") % 2 == 0).alias("held"), F.array_sort("pairs").alias("pairs"))}
        every = reduce(DataFrame.unionByName, [rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()])
        counted = land(spark, every.groupBy("kind", "held", "pairs").count(), "ordinary-paragraphs")
        #: How many ordinary paragraphs of each kind the model knows.
        self.ordinary = {r["kind"]: r["n"] for r in counted.groupBy("kind").agg(F.sum("count").alias("n")).collect()}
        factor = F.create_map(*[F.lit(x) for kind, n in self.ordinary.items() for x in (kind, min(1.0, ORDINARY_WEIGHT / n))])[F.col("kind")]
        ordinary = counted.select("held", "pairs", (F.col("count") * factor).alias("weight"))
        learned = compared(spark.createDataFrame(notices, "label int, text string")).withColumn("label", F.col("label").cast("double"))
        examples = learned.select("label", "pairs", F.lit(1.0).alias("weight")).unionByName(
            ordinary.filter("not held").select(F.lit(0.0).alias("label"), "pairs", "weight"))
        learner = LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", predictionCol="_label", probabilityCol="_probability",
                                     rawPredictionCol="_raw", family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60)
        self.model = learner.fit(self.counts.transform(land(spark, examples, "examples")))
        self.threshold = max(0.5, self.reached(ordinary.filter("held")))

    def reached(self, ordinary: DataFrame, share: float = 0.01) -> float:
        """The probability of a family, to four decimals, that at most ``share`` of the ``ordinary`` weight exceeds."""
        reached = F.when(F.col("family") != UNKNOWN, F.round("probability", 4)).otherwise(0.0)
        levels = sorted(self.predict(ordinary).groupBy(reached.alias("level")).agg(F.sum("weight").alias("weight")).collect(), reverse=True)
        left = share * sum(r["weight"] for r in levels)
        for level, weight in levels:
            left -= weight
            if left < 0:
                return level
        return 0.0

    def predict(self, texts: DataFrame) -> DataFrame:
        """Compared ``texts`` with the most probable ``family`` and its ``probability``."""
        chances = vector_to_array("_probability")
        family = F.get(F.array(*map(F.lit, self.families)), F.col("_label").cast("int"))
        return self.model.transform(self.counts.transform(texts)).withColumns(
            {"family": family, "probability": F.array_max(chances)}).select(*texts.columns, "family", "probability")


def licence_notices(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every notice in ``docs``: doc_id, ``paragraph``, ``text``, ``licence``, ``probability`` and ``similarity`` to the family's templates."""
    every = land(spark, for_model(compared(paragraphs(docs).select("doc_id", "paragraph", "text"))), "compared-paragraphs")
    spoken = every.filter("scored").drop("scored", "held")
    model = LicenceModel(spark, every, spoken)
    # The families stand in ``alike`` by name; an unknown one is at no place in it.
    like = F.coalesce(F.get("alike", F.array_position(F.array(*map(F.lit, sorted(PAIRS))), F.col("family")).cast("int") - 1), F.lit(0.0))
    judged = model.predict(spoken).withColumn("similarity", like)
    sure = (F.col("probability") > model.threshold) & (F.col("similarity") >= SIMILAR)
    named = judged.withColumn("licence", F.when(sure, F.col("family")).otherwise(UNKNOWN))
    return named.filter((F.col("licence") != UNKNOWN) | F.col("text").rlike(SUBJECT)).select(
        "doc_id", "paragraph", "text", "licence", "probability", "similarity")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice of every document, with its family."""
    return licence_notices(spark, spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
