SELECT run_id, line_no, NOT ok AS is_malformed,
  TRY_CAST(j -> '$.id' AS BIGINT) AS id,
  j ->> '$.date' AS date,
  j ->> '$.rawContent' AS rawContent,
  j ->> '$.lang' AS lang,
  TRY_CAST(j -> '$.hashtags' AS VARCHAR[]) AS hashtags,
  TRY_CAST(j -> '$.retweetCount' AS BIGINT) AS retweetCount,
  TRY_CAST(j -> '$.likeCount' AS BIGINT) AS likeCount,
  j ->> '$.sourceLabel' AS sourceLabel,
  j ->> '$.user.username' AS username,
  j ->> '$.user.displayname' AS displayname,
  j ->> '$.user.location' AS location,
  TRY_CAST(j -> '$.user.followersCount' AS BIGINT) AS followersCount,
  TRY_CAST(j -> '$.user.friendsCount' AS BIGINT) AS friendsCount
FROM (SELECT run_id, line_no, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok, CASE WHEN coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) THEN CAST(line AS JSON) END AS j
      FROM landing_lines WHERE NOT regexp_full_match(line, '\s*'))
