SELECT reply_id, nullif(left(zipcode, 4), '') AS zipcode_num, nullif(reply, '') AS reply
FROM geocoder_replies
