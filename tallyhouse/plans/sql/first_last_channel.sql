SELECT userid, first_channel, last_channel FROM ${journey_ends}
