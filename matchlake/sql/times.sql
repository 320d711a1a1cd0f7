-- Follows a table "texts" (text). Every valid time text, with its clock time and its instant.
times AS (
    SELECT text, clock, (clock - to_minutes(east)) AT TIME ZONE 'UTC' AS instant
    FROM (
        SELECT text,
               try_cast(p.day AS DATE) + to_hours(hours) + to_minutes(minutes) + to_seconds(seconds)
                   + to_microseconds(rpad(p.fraction, 6, '0')::INT) AS clock,
               if(p.sign = '-', -1, 1) * (zone_hours * 60 + zone_minutes) AS east
        FROM (
            SELECT text,
                   regexp_extract(
                       text,
                       '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?'
                           || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
                       ['day', 'h', 'm', 's', 'fraction', 'sign', 'zh', 'zm']) AS p,
                   ('0' || p['h'])::INT AS hours,
                   ('0' || p['m'])::INT AS minutes,
                   ('0' || p['s'])::INT AS seconds,
                   ('0' || p['zh'])::INT AS zone_hours,
                   ('0' || p['zm'])::INT AS zone_minutes
            FROM (SELECT DISTINCT text FROM texts))
        WHERE p.day >= '0001' AND hours < 24 AND minutes < 60 AND seconds < 60 AND zone_minutes < 60)
    WHERE clock IS NOT NULL AND abs(east) <= 18 * 60)
