-- uses: snapshot_levels
SELECT * FROM snapshot_levels
