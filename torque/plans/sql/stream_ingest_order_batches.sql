-- Every valid cleaned version of the re-sent orders.
SELECT * FROM _valid_versions
