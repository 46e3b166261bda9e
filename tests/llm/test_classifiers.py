import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import quality, toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels")]


@pytest.mark.parametrize(("jobs", "label", "least"), [(toxicity.toxicity_scores, "toxic", 0.95), (quality.quality_scores, "quality", 0.97)])
def test_held_out_documents(spark, tables, jobs, label, least):
    scores = jobs(spark, data_dir("sf0.1"))
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    tried = scores.where("held_out").join(tables[1], "doc_id").select((F.col("predicted") == F.col(label)).cast("int").alias("right"))
    assert tried.agg(F.avg("right")).first()[0] >= least


def test_odd_rows_and_no_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(9)], "doc_id long, quality int, toxic int")
    kept = toxicity.without_toxic(odd_documents, labels, odd_documents, threshold=1.1)
    assert kept.columns == odd_documents.columns and kept.count() == 9
    assert quality.of_quality(odd_documents, labels, odd_documents, threshold=0).count() == 9
    assert quality.of_quality(no_documents, labels.where("false"), no_documents).count() == 0
    assert toxicity.without_toxic(no_documents, labels.where("false"), no_documents).count() == 0


def test_pairs_in_linear_time_equal_all_pairs():
    draw = np.random.default_rng(1)
    model = quality.QualityModel(0.3, draw.normal(size=9), draw.normal(size=(9, 4)))
    x = draw.random(9)
    pairs = sum(model.vector[i] @ model.vector[j] * x[i] * x[j] for i in range(9) for j in range(i))
    raw, _ = quality._sums(np.array([0]), np.arange(9), x, model)
    assert np.isclose(raw[0], 0.3 + model.weight @ x + pairs)


def test_gradient_equals_small_differences():
    draw = np.random.default_rng(2)
    x, filled, y = draw.normal(size=(5, 3, 2)), np.ones((3, 5), bool), np.array([0.0, 1.0, 1.0])
    filled[0, 3:] = False
    h = toxicity.HIDDEN
    w = {f"{k}{way}": draw.normal(0, 0.5, s) for way in "+-" for k, s in (("in", (2, 3 * h)), ("back", (h, 3 * h)), ("bias", 3 * h))}
    w |= {"attend": draw.normal(size=2 * h), "out": draw.normal(size=2 * h), "level": np.zeros(1)}

    def loss():
        states = np.concatenate([toxicity._read(x, w, way) for way in "+-"], 2).astype(float)
        p = toxicity._pool(states, filled, w)[2]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = toxicity._gradient(x, filled, y, w)
    for name, values_of in (w | {"x": x}).items():
        place = tuple(0 for _ in values_of.shape)
        old, values = values_of[place], []
        for step in (1e-2, -1e-2):
            values_of[place] = old + step
            values.append(loss())
        values_of[place] = old
        assert abs((values[0] - values[1]) / 2e-2 - slopes[name][place]) < 2e-3, name


def test_words_enter_by_themselves_and_by_their_most_telling_run():
    evidence = np.zeros(toxicity.NONE + 1, np.float32)
    (block,) = toxicity.blocks(["ab unkindly unkindness"])
    _, gram, valid = toxicity._features(block)
    shared = gram[block.starts[1]]
    assert valid[block.starts[1]] and shared == gram[block.starts[2]]
    evidence[int(shared)] = 2
    buckets = toxicity._buckets(block, evidence)
    assert len(set(buckets[:, 0].tolist())) == 3 and buckets[:, 1].tolist() == [toxicity.NONE, shared, shared]
    vectors = np.zeros((toxicity.NONE + 1, toxicity.VECTOR), np.float32)
    vectors[int(shared)] = 3
    assert toxicity._inputs(buckets, evidence, vectors)[:, [1, -1]].tolist() == [[0, 0], [1, 3], [1, 3]]
