"""An inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011).

The index is fitted on a sample and then applied to batches of unit vectors on the executors.
"""

import math
from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
NO_ANCHOR = -1

_KMEANS_ITERATIONS = 8
_ROUNDING_TOLERANCE = 1e-9
_BATCH_SIZE = 512
_CALIBRATION_PAIRS = 4096


class IvfPqIndex(NamedTuple):
    """IVF-PQ index with inverted list `centroids`, one codebook per subspace and a probe depth.

    `anchors` are the centres of large near-duplicate clusters. Vectors within half the threshold
    angle of the same anchor (cosine similarity of at least `anchor_cosine`) all match each other.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probe_depth: float
    anchors: np.ndarray
    anchor_cosine: float

    def home_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the inverted list of its nearest centroid."""
        return _find_nearest_centroids(vectors, self.centroids).astype(np.int32)

    def probed_lists(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the other lists (columns) that each vector (rows) should probe.

        A list is probed if the vector is within `probe_depth` of its boundary with the assigned
        list. A vector in the middle of its Voronoi cell probes none; one near a corner probes many.
        """
        rows = np.arange(len(vectors))
        distances = _squared_distances(vectors, self.centroids)
        spacing = np.sqrt(
            np.abs(_squared_distances(self.centroids[list_ids], self.centroids))
        )
        is_probed = (
            distances - distances[rows, list_ids, None]
            <= 2 * spacing * self.probe_depth
        )
        is_probed[rows, list_ids] = False
        return is_probed

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of each vector's residual and its L2 reconstruction error."""
        subvectors = _split_into_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _find_nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subvectors, self.codebooks)
        ]
        reconstructed = np.stack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.sqrt(((subvectors - reconstructed) ** 2).sum(axis=(0, 2)))
        return np.stack(codes, axis=1).astype(np.uint8), errors

    def coded_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared asymmetric distances from `queries` (columns) to a list's `codes` (rows)."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = _split_into_subspaces(queries - self.centroids[list_id])
        for subspace, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subspace)[code]
        return distances

    def anchor_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first anchor close to each vector, or `NO_ANCHOR`."""
        anchor_ids = np.full(len(vectors), NO_ANCHOR, np.int32)
        if len(self.anchors):
            is_close = vectors @ self.anchors.T >= self.anchor_cosine
            np.copyto(anchor_ids, is_close.argmax(axis=1), where=is_close.any(axis=1))
        return anchor_ids


def fit_index(
    sample: np.ndarray, num_lists: int, min_cosine: float, recall: float, crowd: float
) -> IvfPqIndex:
    """Fit an index to unit vectors, calibrated to find `recall` of the pairs at `min_cosine`.

    Near duplicates are counted once so that they do not dominate the centroids. The centre of each
    near-duplicate cluster with at least `crowd` sampled vectors becomes an anchor.
    """
    rng = np.random.default_rng(0)
    batches = np.array_split(sample, math.ceil(len(sample) / _BATCH_SIZE))
    labels = np.concatenate(
        [(batch @ sample.T >= min_cosine).argmax(axis=1) for batch in batches]
    )
    representatives, cluster_sizes = np.unique(labels, return_counts=True)
    centres = [
        sample[labels == row].mean(axis=0)
        for row in representatives[cluster_sizes >= crowd]
    ]
    anchors = l2_normalize(np.reshape(centres, (-1, sample.shape[1])))

    deduped = sample[representatives]
    centroids = _k_means(deduped, num_lists, rng)
    residuals = _split_into_subspaces(
        deduped - centroids[_find_nearest_centroids(deduped, centroids)]
    )
    codebooks = np.stack([_k_means(subspace, CODEWORDS, rng) for subspace in residuals])
    # Centroids are biased towards their training vectors, so calibrate on a held-out half.
    calibration_centroids = _k_means(deduped[::2], num_lists, rng)
    depth = _calibrate_probe_depth(
        deduped[1::2], calibration_centroids, min_cosine, recall, rng
    )
    return IvfPqIndex(
        centroids,
        codebooks,
        depth,
        anchors,
        math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE,
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _calibrate_probe_depth(
    sample: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the probe depth needed for `recall` from synthetic pairs at the cosine threshold.

    Pairs are built by rotating sample vectors towards others by the threshold angle. A pair is
    found if the vector nearer to the boundary between their lists probes across it. That vector is
    within half the pair's distance of the boundary, so probing that far guarantees full recall.
    """
    if recall >= 1 or len(centroids) == 1 or sample.shape[1] == 1:
        return math.sqrt(2 - 2 * min_cosine) / 2 + _ROUNDING_TOLERANCE
    starts, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    targets = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = l2_normalize(
        targets - starts * (targets * starts).sum(axis=1, keepdims=True)
    )
    pairs = np.stack(
        [starts, min_cosine * starts + math.sqrt(1 - min_cosine**2) * orthogonal]
    )
    left, right = (
        centroids[_find_nearest_centroids(vectors, centroids)] for vectors in pairs
    )
    normals = (right - left) / (
        np.linalg.norm(right - left, axis=1, keepdims=True) + _ROUNDING_TOLERANCE
    )
    boundary_distances = np.abs(((pairs - (left + right) / 2) * normals).sum(axis=2))
    return float(np.quantile(boundary_distances.min(axis=0), recall, method="higher"))


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into equal-width subvectors with shape (subspace, vector, component)."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)])
    subvectors = padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    return np.ascontiguousarray(subvectors, np.float32)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids).astype(
            points.dtype
        )
    return centroids
