-- The including statement defines the two tables, each keyed by `id`.
WITH paired AS (
    SELECT challenge_id, user_id, answer.created_at AS answered_at,
        proof.created_at AS proven_at, proof.status AS verdict,
        CASE answer.status
            WHEN 'Ditolak' THEN 'Challenge Tidak Diambil'
            WHEN 'Diterima' THEN if(proof.id IS NULL, 'Challenge Belum Dilakukan', NULL)
        END AS label
    FROM challenge_logs AS answer
    LEFT JOIN challenge_confirmations AS proof USING (challenge_id, user_id)
)
SELECT DISTINCT challenge_id, user_id, coalesce(label, verdict) AS status,
    date_trunc('second', if(label IS NULL, proven_at, answered_at)) AS time
FROM paired
