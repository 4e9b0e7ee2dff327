WITH known AS (
    SELECT * FROM model_labels WHERE model_id = (SELECT max(model_id) FROM delay_models)
), live AS (
    UNPIVOT (SELECT msg_offset, dep_station, arr_station, category FROM scorable)
    ON dep_station, arr_station, category INTO NAME field_name VALUE label_text
)
SELECT field_name, label_text, count(*) AS messages, min(msg_offset) AS first_offset,
       (SELECT count(*) FROM known k WHERE k.field_name = live.field_name)::int AS fallback_index
FROM live ANTI JOIN known USING (field_name, label_text)
GROUP BY field_name, label_text
