SELECT *, (probability > 0.5)::INT AS predicted FROM model_scores WHERE probability IS NOT NULL AND outcome IN (0, 1)
