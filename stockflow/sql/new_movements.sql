-- The snapshot rows and inserts of the movement topic, each once.
SELECT DISTINCT * FROM movement_changes WHERE __op IN ('r', 'c')
