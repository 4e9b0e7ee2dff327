SELECT row_id, model_id, arr_delay, prediction, arr_delay - prediction AS residual
FROM scored_history
WHERE is_newest
