-- Topic records with their payload as JSON, null unless it is exactly one object.
SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc FROM topic_records
