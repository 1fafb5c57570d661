-- uses: distinct_revisions, identity_reverts
SELECT r.rev_id, r.page_id, r.ts,
    min(v.rev_id) AS revert_rev_id,
    date_sub('second', r.ts, arg_min(v.ts, v.rev_id)) AS seconds_to_revert,
    r.rev_id IN (SELECT rev_id FROM identity_reverts) AS was_revert
FROM distinct_revisions r
JOIN identity_reverts v
  ON v.page_id = r.page_id AND r.rev_id > v.restored_rev_id AND r.rev_id < v.rev_id
GROUP BY r.rev_id, r.page_id, r.ts
