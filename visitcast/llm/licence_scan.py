"""Detect licence statements with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph to a licence family or
to the unknown class, which covers ordinary text and unsupported licences. The softmax temperature and the unknown
class's logit offset are calibrated on held-out paragraphs. A prediction is confirmed only if the paragraph contains
most of the n-grams in one of the predicted family's templates.

Paragraphs are split at blank lines and at line breaks that follow the end of a sentence. Raw text is never shuffled,
only the indices of in-vocabulary n-grams. A paragraph with no such n-grams is treated as unknown.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exp,
    explode,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from visitcast.llm.documents import (
    DOC_ID,
    TEXT,
    bind,
    array_literal,
    constant_table,
    document_id,
    sanitize_text,
)
from visitcast.llm.licence_texts import TEMPLATES, UNKNOWN
from visitcast.scratch import checkpoint

_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))\s*+"

# N-grams made up entirely of stop words and numbers carry no licence signal.
_STOP_WORD_PATTERN = r"(a|an|and|are|as|at|be|by|for|from|in|is|it|no|of|on|or|that|the|this|to|was|with|\d+)"
_STOP_NGRAM_PATTERN = rf"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})?$"

_CALIBRATION_FOLDS = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenceModel:
    """The n-gram weights, intercept and templates for each class in ``families``. The unknown class is at index 0.

    Each template is stored as a list of indices into ``grams``.
    """

    families: list[str]
    grams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    def logits(self, features: Column) -> Column:
        """Compute each family's logit from an array of a paragraph's distinct n-gram indices."""
        return zip_with(
            array_literal(self.weights, "array<array<double>>"),
            array_literal(self.intercepts, "array<double>"),
            lambda weights, intercept: aggregate(
                features, intercept, lambda acc, idx: acc + weights[idx]
            ),
        )


def fit_licence_model(
    paragraphs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_rows: int = 100_000,
    max_ngrams: int = 4_096,
    reg_param: float = 3e-4,
) -> LicenceModel:
    """Fit the classifier on up to ``max_rows`` rows of ``text`` and ``family``, holding out a fifth for calibration.

    The vocabulary is the template n-grams plus the ``max_ngrams`` most frequent n-grams in the examples. Families
    missing from ``templates`` are labelled unknown, and rows with nulls are dropped. Every family needs examples.
    """
    families = [UNKNOWN, *templates]
    label = greatest(array_position(lit(families), col("family")) - 1, lit(0)).alias(
        "label"
    )
    is_held_out = (pmod(F.hash(TEXT), lit(_CALIBRATION_FOLDS)) == 0).alias("held_out")
    sample = (
        paragraphs.select(TEXT, "family")
        .dropna()
        .orderBy(xxhash64(TEXT), "family")
        .limit(max_rows)
    )
    template_rows = [
        {"text": text, "family": family}
        for family, texts in templates.items()
        for text in texts
    ]
    template_examples = constant_table(
        paragraphs.sparkSession, template_rows, "text string, family string"
    ).select(label, _extract_ngrams(col(TEXT)))
    examples = checkpoint(
        sample.select(label, _extract_ngrams(col(TEXT)), is_held_out).union(
            template_examples.withColumn("held_out", lit(False))
        )
    )

    template_ngrams = template_examples.collect()
    counts = examples.select(explode("grams").alias("gram")).groupBy("gram").count()
    top_ngrams = (
        counts.filter("count > 1").orderBy(desc("count"), "gram").limit(max_ngrams)
    )
    vocabulary = sorted(
        {row.gram for row in top_ngrams.collect()}.union(
            *(row.grams for row in template_ngrams)
        )
    )
    ngram_to_idx = {ngram: idx for idx, ngram in enumerate(vocabulary)}

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=40
    )
    fitted = regression.fit(vectorizer.transform(examples.filter("NOT held_out")))
    model = LicenceModel(
        families,
        vocabulary,
        fitted.coefficientMatrix.toArray().round(4).tolist(),
        fitted.interceptVector.toArray().round(4).tolist(),
        [
            [
                [ngram_to_idx[ngram] for ngram in ngrams]
                for label, ngrams in template_ngrams
                if label == i
            ]
            for i in range(len(families))
        ],
    )
    return _calibrate(model, examples.filter("held_out"))


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.8
) -> DataFrame:
    """Return the paragraphs classified as a known family, identified by ``doc_id`` and zero-based ``paragraph_no``.

    Each row has the predicted ``family``, its calibrated ``probability``, and ``similarity``: the highest fraction of
    a template's n-grams found in the paragraph, across that family's templates. ``confirmed`` is true if this is at
    least ``min_similarity``. Null and empty texts produce no rows, documents are deduplicated by id and text, and ties
    resolve to the unknown class.
    """
    vocabulary = docs.sparkSession.range(1).select(
        posexplode(array_literal(model.grams, "array<string>")).alias("feature", "gram")
    )
    paragraph_keys = [DOC_ID, "text_hash", "paragraph_no"]
    word_pairs = arrays_zip(col("words"), F.slice("words", 2, size("words")))
    features = (
        docs.select(document_id(), sanitize_text())
        .withColumn("text_hash", xxhash64(TEXT))
        .select(
            DOC_ID,
            "text_hash",
            posexplode(split(TEXT, _PARAGRAPH_BREAK)).alias("paragraph_no", TEXT),
        )
        .select(*paragraph_keys, _tokenize(col(TEXT)).alias("words"))
        .select(*paragraph_keys, inline_outer(word_pairs).alias("word", "following"))
        .select(
            *paragraph_keys,
            explode(array("word", concat("word", lit(" "), "following"))).alias("gram"),
        )
        .join(broadcast(vocabulary), "gram")
        .groupBy(*paragraph_keys)
        .agg(sort_array(collect_set("feature")).alias("features"))
    )

    def compute_containment(template: Column) -> Column:
        return try_divide(size(array_intersect(template, "features")), size(template))

    templates = array_literal(model.templates, "array<array<array<int>>>")[col("best")]
    similarity = array_max(transform(templates, compute_containment)).alias(
        "similarity"
    )
    return (
        features.select(
            *paragraph_keys,
            "features",
            inline(array(bind(model.logits(col("features")), _predict_top_class))),
        )
        .filter("best > 0")
        .select(
            DOC_ID,
            "paragraph_no",
            lit(model.families)[col("best")].alias("family"),
            "probability",
            similarity,
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.8
) -> DataFrame:
    """Return the confirmed ``licences`` and the ``findings`` (best paragraph per predicted family) for each ``doc_id``.

    Documents with no findings, including null or empty texts, get two empty arrays. Rows with the same id are grouped
    together, as are rows with a null id. Empty input gives an empty result. Use :func:`classify_paragraphs` to list
    every matching paragraph.
    """
    finding = struct("family", "paragraph_no", "probability", "similarity", "confirmed")
    rank_key = struct("similarity", "probability", -col("paragraph_no"))
    best_findings = (
        classify_paragraphs(docs, model, min_similarity)
        .groupBy(DOC_ID, "family")
        .agg(max_by(finding, rank_key).alias("finding"))
    )
    all_docs = best_findings.unionByName(
        docs.select(document_id()), allowMissingColumns=True
    )
    return all_docs.groupBy(DOC_ID).agg(
        sort_array(collect_list(when(col("finding.confirmed"), col("family")))).alias(
            "licences"
        ),
        sort_array(collect_list("finding")).alias("findings"),
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(text: Column) -> Column:
    def build_ngrams(words: Column) -> Column:
        bigrams = zip_with(
            words,
            F.slice(words, 2, size(words)),
            lambda left, right: concat(left, lit(" "), right),
        )
        return array_distinct(
            F.filter(
                concat(words, bigrams), lambda ngram: ~ngram.rlike(_STOP_NGRAM_PATTERN)
            )
        )

    return bind(_tokenize(text), build_ngrams).alias("grams")


def _softmax_at(logits: Column, target_logit: Column) -> Column:
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - target_logit)
    )


def _predict_top_class(logits: Column) -> Column:
    top_class = (array_position(logits, array_max(logits)) - 1).cast("int")
    return struct(
        top_class.alias("best"),
        _softmax_at(logits, array_max(logits)).alias("probability"),
    )


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the temperature and unknown-class offset to minimize held-out log loss, and apply them to the model."""
    vocabulary = array_literal(model.grams, "array<string>")
    indices = transform(
        "grams", lambda ngram: (array_position(vocabulary, ngram) - 1).cast("int")
    )
    examples = checkpoint(
        held_out.select(
            col("label").cast("int"), array_remove(indices, -1).alias("features")
        )
    )
    param_grid = [
        {"temperature": temp, "offset": offset}
        for temp, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    adjusted_logits = transform(
        "logits",
        lambda logit, class_idx: logit / col("temperature")
        + when(class_idx == 0, col("offset")).otherwise(0),
    )
    loss = -log(
        bind(adjusted_logits, lambda logits: _softmax_at(logits, logits[col("label")]))
    )
    best_params = (
        examples.select("label", model.logits(col("features")).alias("logits"))
        .select(
            "*",
            inline(
                array_literal(
                    param_grid, "array<struct<temperature double, offset double>>"
                )
            ),
        )
        .groupBy("temperature", "offset")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "temperature", "offset")
        .first()
    )
    if best_params is None:
        return model
    intercepts = [intercept / best_params.temperature for intercept in model.intercepts]
    intercepts[0] += best_params.offset
    weights = [
        [round(weight / best_params.temperature, 4) for weight in row]
        for row in model.weights
    ]
    return replace(model, weights=weights, intercepts=intercepts)
