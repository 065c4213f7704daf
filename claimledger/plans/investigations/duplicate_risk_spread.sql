-- uses: filings
WITH RECURSIVE arcs AS (
    SELECT 'c' || claimant AS source, 'p' || reference AS target FROM filings
    UNION
    SELECT 'p' || reference, 'c' || claimant FROM filings
), marked AS (
    SELECT DISTINCT 'c' || claimant AS source
    FROM filings
    JOIN audit_decisions USING (submission_id)
    WHERE new_status = 'REJECTED'
), nodes AS (
    SELECT source AS node, count(*) AS degree,
           if(source IN (SELECT source FROM marked), 1 / (SELECT count(*) FROM marked), 0) AS seed
    FROM arcs
    GROUP BY source
), scores(step, node, degree, score) AS (
    SELECT 0, node, degree, seed FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * n.seed + 0.85 * sum(s.score / s.degree)
    FROM scores s
    JOIN arcs ON source = s.node
    JOIN nodes n ON n.node = target
    WHERE step < 10
    GROUP BY step, n.node, n.degree, n.seed
)
SELECT if(node[1] = 'c', 'claimant', 'policy') AS node_type, node[2:] AS node, score
FROM scores
WHERE step = 10
