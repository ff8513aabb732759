import pytest

from cartomill.models.shapes import SHAPE_KIND
from tests.planar import polygon, rectangle

SCHEMA = "shape_id bigint, kind string, geom binary"


def house(size):
    return rectangle(0, 0, 8 + size / 10, 9)


def wood(size):
    return polygon([(0, 0), (90 + size, 20), (130, 110), (40, 70 + size), (-30, 90)])


def make_labeled_examples(test_label=None):
    specs = (
        (shape_id, *(("building", house), ("forest", wood))[shape_id % 2])
        for shape_id in range(60)
    )
    return [
        (shape_id, (shape_id % 5 == 0 and test_label) or label, make_shape(shape_id))
        for shape_id, label, make_shape in specs
    ]


def test_held_out_labels_affect_accuracy_but_not_predictions(table, store):
    def train(rows):
        predictions = SHAPE_KIND.train(table(SCHEMA, rows), store).collect()
        accuracy = store.read(SHAPE_KIND.table).filter("label IS NULL").first().accuracy
        return {row.shape_id: row.probabilities for row in predictions}, accuracy

    (clean_probs, clean_accuracy), (noisy_probs, noisy_accuracy) = train(
        make_labeled_examples()
    ), train(make_labeled_examples("forest")[::-1])
    assert clean_probs == noisy_probs and (clean_accuracy, noisy_accuracy) == (1.0, 0.5)

    unlabeled_df = table(
        SCHEMA, [(1, None, wood(7).moved(4e5, 5e6, 30)), (2, None, house(7))]
    )
    assert [
        row.predicted for row in SHAPE_KIND.classify(unlabeled_df, store).collect()
    ] == ["forest", "building"]


def test_training_without_labels_returns_uniform_probabilities(table, store):
    (row,) = SHAPE_KIND.train(table(SCHEMA, [(1, "Forest", wood(1))]), store).collect()
    assert (row.split, row.probabilities) == (
        "unlabelled",
        {"building": 0.5, "forest": 0.5},
    )
    with pytest.raises(FileNotFoundError):
        SHAPE_KIND.classify(table(SCHEMA, []), store)
