-- Each payable with the original of its chain of reversals, found by walking down from the originals.
WITH RECURSIVE chains AS (
    SELECT locator, locator AS root_locator, 0 AS depth, reversed_locator IS NOT NULL AS broken, amount
    FROM claim_payable
    WHERE reversed_locator IS NULL OR reversed_locator NOT IN (SELECT locator FROM claim_payable)
    UNION ALL
    SELECT undo.locator, root_locator, depth + 1, broken, undo.amount
    FROM chains JOIN claim_payable undo ON undo.reversed_locator = chains.locator
),
netted AS (
    SELECT root_locator, count(*) AS chain_size, coalesce(sum(amount), 0)::DECIMAL(28,4) AS chain_net
    FROM chains
    GROUP BY ALL
)
SELECT locator, root_locator, depth, ifnull(broken, true) AS broken, chain_size, chain_net
FROM claim_payable LEFT JOIN chains USING (locator) LEFT JOIN netted USING (root_locator)
