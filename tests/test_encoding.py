"""Feature tables and encoded rows. All levels are made up."""

import numpy as np
import pandas as pd
from seglab.plans import parcels as P
from seglab.plans.delimited import prepare_delimited_file
from seglab.session import fresh_dir

ROWS = "id long, split string, x double, code double, town string"


def test_model_matrix_matches_pandas(spark, small_dir):
    rows = P.clean_features(spark, small_dir).toPandas().set_index("id").sort_index()
    wide = rows[P.CONTINUOUS].astype(float)
    for c in P.CATEGORIES:
        wide = pd.concat([wide, pd.get_dummies(rows[c], prefix=c).iloc[:, 1:].astype(float)], axis=1)
    train = wide[rows.split == "train"]
    low, span = train.min(), train.max() - train.min()
    expected = (wide - low) / span.where(span > 0, np.inf)
    found = P.model_matrix(spark, small_dir).toPandas().set_index("id").sort_index()
    assert np.allclose(np.stack(found.features), expected.to_numpy())
    assert found.logerror.equals(rows.logerror) and found.split.equals(rows.split)
    assert P.model_features(spark, small_dir).count() == wide.shape[1]


def test_delimited_file_with_text_columns(spark):
    path = fresh_dir(spark, "delimited-text")
    lines = ["key;town;size;target", *(f"{i};{['St. John', 'x', 'a b'][i % 3]};{i};{'yes' if i % 2 else 'no'}" for i in range(60)), "99;;1;no"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    out = prepare_delimited_file(spark, path, key="key").toPandas()
    assert list(out.columns) == ["key", "split", "town", "size", "target"] and len(out) == 60
    assert {(r.key % 3, tuple(r.town)) for r in out.itertuples()} == {(0, (0.0, 0.0)), (1, (0.0, 1.0)), (2, (1.0, 0.0))}
    assert out.groupby("target").split.value_counts().to_dict() == {
        (t, s): n for t in ("no", "yes") for s, n in (("train", 18), ("test", 6), ("validate", 6))}
