SELECT msg_offset, model_id, prediction
FROM (SELECT msg_offset,
             (SELECT first(model_id ORDER BY saved_at DESC, model_id DESC) FROM delay_models
              WHERE epoch_us(saved_at) <= epoch_us(logged_at)) AS model_id
      FROM scorable)
LEFT JOIN scored_topic USING (msg_offset, model_id)
