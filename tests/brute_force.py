"""Dense-matrix reference implementations for small datasets."""

import numpy as np
import pandas as pd

from nearshelf.queries import shared_sql
from tests.comparison import run_sql


def load_current_ratings(data_dir: str) -> pd.DataFrame:
    """Load the current ratings, setting ``is_training`` on those made before the test period."""
    query = f"""WITH {shared_sql.SPLIT_RATINGS_CTE}
    SELECT user_id, item_id, rating, true AS is_training FROM training
    UNION ALL SELECT user_id, item_id, rating, false FROM test"""
    return run_sql(query, data_dir).to_pandas()


def build_centered_matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    """Build a user-item matrix centered on each user's mean rating, with NaN for missing ratings."""
    matrix = ratings.pivot(index="user_id", columns="item_id", values="rating")
    return matrix.sub(matrix.mean(axis=1), axis=0)


def cosines(matrix: pd.DataFrame) -> pd.DataFrame:
    """Compute pairwise cosine similarities between columns with a nonzero norm, with 0 on the diagonal."""
    values = matrix.fillna(0.0)
    norms = np.sqrt((values**2).sum())
    normalized = (values / norms).loc[:, norms >= 1e-12]
    return (normalized.T @ normalized * (1 - np.eye(normalized.shape[1]))).round(9)


def cells(matrix: pd.DataFrame, row_labels, column_labels) -> np.ndarray:
    """Look up the matrix value for each pair of row and column labels."""
    return np.array(
        [matrix.at[row, column] for row, column in zip(row_labels, column_labels)]
    )


def sum_top_similarities(similarities: pd.DataFrame, k: int) -> float:
    """Sum each row's top ``k`` positive similarities across all rows."""
    return np.sort(similarities.to_numpy().clip(min=0))[:, -k:].sum()
