"""Two-tower model: scores are dot products of the L2-normalised outputs of a user tower and a book tower.

A tower's input is a learned id embedding, optionally concatenated with fixed features. Training uses
local SGD with model averaging (McMahan et al., 2017). In each epoch, every shard runs Adam over its own
ratings in shuffled mini-batches. Embedding replicas are then averaged in a shuffle, weighted by rating
count, and layer weights by tree aggregation; Adam's moments are averaged with them. An epoch is thus one
pass over the shards regardless of the batch count, and the embedding tables always stay distributed.

Two measures keep the result nearly independent of the shard count. Every shard takes the same number of
steps, regardless of its size. And a shard with only some of an id's ratings scales its update up to approximate
the update from all of them, so that averaging does not slow convergence for ids spread across many shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    lit,
    size,
    struct,
    xxhash64,
)

from shelfrank.functions.arrays import (
    flatten_list_array,
    rowwise_dot,
    matrix_to_list_array,
    seeded_normal_vectors,
    batch_slices,
    sparse_dense_matmul,
)
from shelfrank.functions.numeric import (
    NEUTRAL_RATING,
    normalize_rating,
    denormalize_rating,
)
from shelfrank.models.factors import VECTOR_DDL, FactorModel
from shelfrank.models.network import Adam, Tower, clip_norm
from shelfrank.operators.activity import ENTITIES
from shelfrank.operators.partitioning import n_pieces
from shelfrank.operators.shards import (
    Shard,
    ShardedRatings,
    ShardEntityIndex,
    Vectors,
    get_default_shard_count,
)
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.scratch import ScratchArea, dropping_shuffles, materialize
from shelfrank.sources.store import Store

LAYER_DDL = "entity string, sizes array<int>, weights array<float>"
HISTORY_DDL = "epoch int, n_examples long, loss double"

# Within an epoch an embedding converges roughly exponentially: its error shrinks by a factor of e per this many ratings.
SETTLING_RATINGS = 4


@dataclass(frozen=True)
class TowerSettings:
    """Network architecture and training hyperparameters.

    A shard's ratings are split into batches of ``batch_size`` or, if that is None, into ``n_batches`` equal batches.
    """

    embedding_size: int = 64
    hidden_sizes: tuple[int, ...] = (128, 64)
    epochs: int = 5
    batch_size: int | None = None
    n_batches: int = 12
    learning_rate: float = 0.001
    max_gradient_norm: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class TwoTowerModel(FactorModel):
    """Two-tower model with tower inputs in ``embeddings``, outputs in ``vectors`` and per-epoch loss in ``history``."""

    embeddings: DataFrame
    layers: DataFrame
    history: DataFrame
    settings: dict

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: TowerSettings = TowerSettings(),
        user_features: DataFrame | None = None,
        book_features: DataFrame | None = None,
        progress: Store | None = None,
    ) -> "TwoTowerModel":
        """Train with squared error loss on ratings normalised to [0, 1].

        Feature tables contain the id and numeric columns, ideally standardised; missing values are treated as 0.
        If ``progress`` is given, each epoch is checkpointed there and a later call resumes from the last checkpoint.
        """
        spark = train.sparkSession
        n_examples = train.count()
        examples = train.select(
            "user_id", "book_id", normalize_rating("rating").alias("value")
        )
        sizes, feature_joiners = {}, {}
        for entity, features in zip(ENTITIES, (user_features, book_features)):
            names = (
                []
                if features is None
                else [name for name in features.columns if name != f"{entity}_id"]
            )
            if names:
                feature_joiners[entity] = partial(
                    _attach_features, entity=entity, features=features, names=names
                )
            sizes[entity] = (
                settings.embedding_size + len(names),
                *settings.hidden_sizes,
                settings.embedding_size,
            )
        network = _Network.initial(sizes, settings.seed)
        embeddings, losses = create_literal_df(spark, [], VECTOR_DDL), []
        if n_examples:
            network, embeddings, losses = _train(
                examples, n_examples, feature_joiners, network, settings, progress
            )
        return cls(
            vectors=materialize(embeddings.mapInArrow(network.outputs, VECTOR_DDL)),
            n_factors=settings.embedding_size,
            default_rating=NEUTRAL_RATING,
            embeddings=embeddings,
            layers=create_literal_df(
                spark,
                [(name, sizes[name], network.weights[name]) for name in ENTITIES],
                LAYER_DDL,
            ),
            history=create_literal_df(
                spark,
                [(n, n_examples, loss) for n, loss in enumerate(losses, 1)],
                HISTORY_DDL,
            ),
            settings=asdict(settings),
        )

    def to_rating(self, product: Column) -> Column:
        """Map the dot product back to the rating scale."""
        return denormalize_rating(product)


@dataclass(frozen=True)
class _Network:
    """Layer sizes, flat weights and Adam moments of both towers. Their size is independent of the data volume."""

    sizes: dict[str, tuple[int, ...]]
    weights: dict[str, np.ndarray]
    moments: dict[str, np.ndarray]

    @classmethod
    def initial(cls, sizes: dict[str, tuple[int, ...]], seed: int) -> "_Network":
        rng = np.random.default_rng(seed)
        return cls(
            sizes,
            {entity: Tower.initial(sizes[entity], rng).weights for entity in ENTITIES},
            {},
        )

    def with_state(self, flat_state: np.ndarray) -> "_Network":
        """Return a network restored from the concatenated ``_TowerTrainer.layer_state`` of both towers."""
        weights, moments = {}, {}
        for entity, state in zip(
            ENTITIES,
            np.split(flat_state.astype(np.float32), [3 * len(self.weights["user"])]),
        ):
            weights[entity], moments[entity] = np.split(state, [len(state) // 3])
        return _Network(self.sizes, weights, moments)

    def tower(self, entity: str) -> Tower:
        return Tower(self.sizes[entity], self.weights[entity])

    def outputs(self, embeddings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in embeddings:
            for entity in ENTITIES:
                rows = batch.filter(pc.equal(batch["entity"], entity))
                vectors = self.tower(entity).forward(
                    flatten_list_array(rows["vector"]).reshape(
                        -1, self.sizes[entity][0]
                    )
                )
                yield rows.drop_columns("vector").append_column(
                    "vector", matrix_to_list_array(vectors)
                )


def _attach_features(
    rows: DataFrame, entity: str, features: DataFrame, names: list[str]
) -> DataFrame:
    join_key = f"{entity}_id"
    feature_structs = features.select(join_key, struct(*names).alias("own"))
    values = (
        coalesce(col("own")[name].cast("float"), lit(0).cast("float")) for name in names
    )
    return (
        rows.join(feature_structs, join_key, "left")
        .withColumn(f"{entity}_features", array(*values))
        .drop("own")
    )


def _train(
    examples: DataFrame,
    n_examples: int,
    feature_joiners: dict[str, Callable[[DataFrame], DataFrame]],
    network: _Network,
    settings: TowerSettings,
    progress: Store | None,
) -> tuple[_Network, DataFrame, list[float]]:
    """Run the training loop and return the trained network, the averaged embeddings and the per-epoch losses."""
    with ScratchArea(examples.sparkSession) as scratch:
        shards = ShardedRatings.build(
            examples,
            n_examples,
            get_default_shard_count(examples, n_examples),
            scratch,
            feature_joiners,
        )
        if progress is not None:
            enriched = reduce(
                lambda df, add_features: add_features(df),
                feature_joiners.values(),
                examples,
            )
            with dropping_shuffles(examples.sparkSession):
                checksum = enriched.agg(bit_xor(xxhash64(*enriched.columns))).first()[0]
            progress.pin(
                asdict(settings)
                | {"epochs": None, "examples": checksum, "shards": shards.n_shards}
            )
        state, losses = None, []
        for epoch in range(1, settings.epochs + 1):
            # Adam moments are two thirds of an id's state and are only needed if another epoch may follow.
            needs_moments = epoch < settings.epochs or progress is not None
            train_fn = partial(
                _train_shard,
                network=network,
                settings=settings,
                epoch=epoch,
                with_moments=needs_moments,
            )
            if progress is not None and progress.table(f"epoch_{epoch}").exists():
                sums = progress.read(f"epoch_{epoch}")
            else:
                sums = shards.advance(train_fn, state, rounded=epoch < settings.epochs)
                if progress is not None:
                    checkpoint = progress.write(f"epoch_{epoch}", sums)
                    scratch.release(sums)
                    sums = checkpoint
            scratch.release(state)
            means = shards.total(sums, "network") / n_examples
            losses.append(float(means[0]))
            network, state = network.with_state(means[1:]), sums.filter(
                col("kind") != "network"
            )
        n_moments = 0 if progress is None else 2 * settings.embedding_size
        without_moments = F.slice("vector", 1, size("vector") - n_moments)
        embeddings = (
            shards.means(state)
            .select("kind", "id", without_moments)
            .toDF("entity", "id", "vector")
        )
        return network, materialize(embeddings), losses


class _TowerTrainer:
    """Trains one tower within a task. Each ``state`` row holds an id's inputs followed by its embedding's moments."""

    def __init__(
        self,
        network: _Network,
        entity: str,
        state: np.ndarray,
        settings: TowerSettings,
        n_steps: int,
    ):
        self._tower = network.tower(entity)
        self._size = settings.embedding_size
        self._start, moments = np.hsplit(state.astype(np.float32), [-2 * self._size])
        self._inputs = self._start.copy()
        self._tower_adam = Adam(
            self._tower.weights,
            settings.learning_rate,
            network.moments.get(entity),
            n_steps,
        )
        self._embedding_adam = Adam(
            self._inputs[:, : self._size], settings.learning_rate, moments, n_steps
        )

    def forward(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output vectors for a batch's distinct ids, and each example's index into them."""
        self._rows, inverse_indices = np.unique(positions, return_inverse=True)
        return self._tower.forward(self._inputs[self._rows]), inverse_indices

    def backward(self, grad: np.ndarray) -> list[np.ndarray]:
        self._embedding_gradient = self._tower.backward(grad.astype(np.float32))[
            :, : self._size
        ]
        return [self._tower.gradient, self._embedding_gradient]

    def step(self) -> None:
        self._tower_adam.step(self._tower.gradient)
        self._embedding_adam.step(self._embedding_gradient, self._rows)

    def layer_state(self) -> np.ndarray:
        return np.append(self._tower.weights, self._tower_adam.moments).astype(
            np.float64
        )

    def id_state(
        self,
        entity_index: ShardEntityIndex,
        total_counts: np.ndarray,
        with_moments: bool,
    ) -> Vectors:
        """Return each id's state, with its update extrapolated from this shard's rating count to ``total_counts``."""
        update_scale = np.expm1(-total_counts / SETTLING_RATINGS) / np.expm1(
            -entity_index.counts / SETTLING_RATINGS
        )
        inputs = self._start + update_scale[:, None] * (self._inputs - self._start)
        parts = [inputs, self._embedding_adam.moments] if with_moments else [inputs]
        return entity_index.send_for_mean(np.hstack(parts, dtype=np.float32))


def _train_shard(
    shard: Shard,
    received: dict[str, Vectors],
    network: _Network,
    settings: TowerSettings,
    epoch: int,
    with_moments: bool = True,
) -> dict[str, Vectors]:
    """Train one epoch on one shard. Results are weighted by rating count so that they can be averaged by summing."""
    n_examples = len(shard.values)
    steps = list(
        batch_slices(
            n_examples, settings.batch_size or n_pieces(n_examples, settings.n_batches)
        )
    )
    states = {
        name: received[name].means() if received else _init_state(shard, name, settings)
        for name in ENTITIES
    }
    user_trainer, book_trainer = (
        _TowerTrainer(network, name, states[name], settings, (epoch - 1) * len(steps))
        for name in ENTITIES
    )
    shuffled_indices = np.random.default_rng(
        [settings.seed, epoch, shard.number]
    ).permutation(n_examples)
    squared_error = 0.0
    for batch in (shuffled_indices[step] for step in steps):
        user_vectors, user_indices = user_trainer.forward(shard.users.positions[batch])
        book_vectors, book_indices = book_trainer.forward(shard.books.positions[batch])
        errors = (
            rowwise_dot(user_vectors, user_indices, book_vectors, book_indices)
            - shard.values[batch]
        )
        squared_error += errors @ errors
        loss_grads = 2 * errors / len(batch)
        gradients = user_trainer.backward(
            sparse_dense_matmul(user_indices, book_indices, loss_grads, book_vectors)
        )
        gradients += book_trainer.backward(
            sparse_dense_matmul(book_indices, user_indices, loss_grads, user_vectors)
        )
        clip_norm(gradients, settings.max_gradient_norm)
        user_trainer.step()
        book_trainer.step()
    layer_states = np.append(user_trainer.layer_state(), book_trainer.layer_state())
    return {
        "user": user_trainer.id_state(
            shard.users, received.get("user", shard.users).counts, with_moments
        ),
        "book": book_trainer.id_state(
            shard.books, received.get("book", shard.books).counts, with_moments
        ),
        "network": Vectors.single(np.append(squared_error, layer_states * n_examples)),
    }


def _init_state(shard: Shard, entity: str, settings: TowerSettings) -> np.ndarray:
    """Initialise each id's state: a normal embedding (std 0.01, same in every shard), any features and zero moments."""
    entity_index = shard.users if entity == "user" else shard.books
    seed = 2 * settings.seed + ENTITIES.index(entity)
    parts = [
        0.01 * seeded_normal_vectors(entity_index.ids, settings.embedding_size, seed)
    ]
    if entity in shard.features:
        parts.append(shard.features[entity].reshape(len(entity_index.ids), -1))
    return np.hstack(
        [*parts, np.zeros((len(entity_index.ids), 2 * settings.embedding_size))]
    )
