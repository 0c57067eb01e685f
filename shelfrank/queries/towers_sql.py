"""SQL equivalents of the queries on stored embeddings."""

NORMALIZED_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id,
           if(len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding), embedding, NULL)::DOUBLE[] AS v
    FROM embeddings),
measured AS (SELECT *, sqrt(if(len(v) = 0, 0, list_sum(list_transform(v, lambda x: x * x)))) AS norm FROM usable)
SELECT vec_id, norm, list_transform(v, lambda x: x / greatest(norm, 1e-12)) AS unit_vector FROM measured
"""
