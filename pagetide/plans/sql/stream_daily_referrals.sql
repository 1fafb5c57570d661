-- uses: count_by_device
SELECT * FROM count_by_device WHERE requests > 100
