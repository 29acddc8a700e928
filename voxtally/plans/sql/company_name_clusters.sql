WITH RECURSIVE
links (here, there) AS (SELECT name_a, name_b FROM near_pairs UNION ALL SELECT name_b, name_a FROM near_pairs),
reachable (company_name, other) AS (
    SELECT company_name, company_name FROM companies
    UNION
    SELECT company_name, there FROM reachable JOIN links ON here = other
)
SELECT
    own.company_name,
    first(other ORDER BY peer.response_count DESC, other) AS proposed_name,
    own.response_count,
    count(*) AS cluster_size,
    sum(peer.response_count)::BIGINT AS cluster_responses
FROM reachable r
JOIN companies own ON own.company_name = r.company_name
JOIN companies peer ON peer.company_name = other
GROUP BY own.company_name, own.response_count
